WITH RECURSIVE rules AS (
    SELECT rule_id, priority, scope_field, scope_value, metric, bound, keep_existing, NULL::TIMESTAMPTZ AS valid_from,
           (SELECT min(scanned_at) FROM template_scans WHERE id = rule_id) AS valid_to
    FROM stored_rules
    UNION ALL
    SELECT id, 98, 'alarm_id', id,
           CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END, 1, true,
           scanned_at, lead(scanned_at) OVER (PARTITION BY id ORDER BY scanned_at)
    FROM (SELECT DISTINCT * FROM template_scans)
    QUALIFY delete_flag = 0
), winners AS (
    SELECT seq, first(rule_id ORDER BY priority DESC, rule_id) AS rule_id
    FROM (
        SELECT *,
               CASE metric WHEN 'jitter' THEN jitter WHEN 'time_cost' THEN time_cost WHEN 'dns_cost' THEN dns_cost END
                   AS score
        FROM (
            SELECT * FROM probe_messages JOIN rules ON scope_field = 'alarm_id' AND scope_value = alarm_id
            UNION ALL
            SELECT * FROM probe_messages JOIN rules ON scope_field = 'task_type_name' AND scope_value = task_type_name
        )
    )
    WHERE score > bound AND NOT isnan(score) AND NOT (keep_existing AND alarm_info_detail IS NOT NULL)
      AND coalesce(received_at >= valid_from, true) AND coalesce(received_at < valid_to, true)
    GROUP BY seq
), alarms AS MATERIALIZED (
    SELECT alarm_id, seq, rule_id, received_at, epoch_us(received_at) AS tick,
           row_number() OVER (PARTITION BY alarm_id ORDER BY received_at, seq) AS place
    FROM probe_messages LEFT JOIN winners USING (seq)
    WHERE coalesce(rule_id, alarm_info_detail) IS NOT NULL AND alarm_id IS NOT NULL AND test_time IS NOT NULL
), linked AS MATERIALIZED (
    SELECT a.*, t.place AS next_opener
    FROM alarms a
    ASOF LEFT JOIN (SELECT alarm_id, tick, min(place) AS place FROM alarms GROUP BY ALL) t
        ON t.alarm_id = a.alarm_id AND a.tick + 5000000 <= t.tick
), openers AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT l.* FROM openers o JOIN linked l ON l.alarm_id = o.alarm_id AND l.place = o.next_opener
)
SELECT o.alarm_id, o.seq AS first_seq, o.received_at AS opened_at, count(*) AS alarm_count,
       list_sort(list_distinct(list(a.rule_id))) AS rule_ids
FROM alarms a ASOF JOIN openers o ON o.alarm_id = a.alarm_id AND a.place >= o.place
GROUP BY ALL
HAVING alarm_count >= 3
