WITH hits AS (
    SELECT * FROM ${rule_hits}
    WHERE rule_id = (SELECT rule_id FROM stored_rules ORDER BY rule_version DESC, rule_id DESC LIMIT 1)
)
SELECT seq, id, task_type_name, alarm_id, rule_id, coalesce(detail, m.alarm_info_detail) AS alarm_info_detail,
       coalesce(detail, m.alarm_info_detail) IS NOT NULL AS is_alarm
FROM probe_messages m LEFT JOIN hits USING (seq)
