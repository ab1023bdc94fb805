SELECT m.seq, id, alarm_id, rule_id, score, coalesce(detail, alarm_info_detail) AS alarm_info_detail
FROM probe_messages m LEFT JOIN ${rule_hits} h ON h.seq = m.seq AND hit_rank = 1
WHERE rule_id IS NOT NULL OR m.alarm_info_detail IS NOT NULL
