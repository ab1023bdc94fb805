-- Every pair of a message and a stored rule that hits it.
SELECT seq, rule_id, received_at, score,
       CAST(row_number() OVER (PARTITION BY seq ORDER BY priority DESC, rule_id) AS INTEGER) AS hit_rank,
       replace(detail_template, '{id}', coalesce(id, 'null')) AS detail
FROM (
    SELECT *, CASE metric WHEN 'jitter' THEN jitter WHEN 'time_cost' THEN time_cost WHEN 'dns_cost' THEN dns_cost END
              AS score
    FROM (
        SELECT * FROM probe_messages JOIN stored_rules ON scope_field = 'alarm_id' AND scope_value = alarm_id
        UNION ALL
        SELECT * FROM probe_messages JOIN stored_rules
            ON scope_field = 'task_type_name' AND scope_value = task_type_name
    )
)
WHERE score > bound AND NOT isnan(score) AND NOT (keep_existing AND alarm_info_detail IS NOT NULL)
