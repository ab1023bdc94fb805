WITH outcomes AS (
    SELECT rule_id, count(seq) AS hits, count(*) FILTER (hit_rank = 1) AS wins, max(received_at) AS last_hit_at
    FROM stored_rules LEFT JOIN ${rule_hits} USING (rule_id)
    GROUP BY ALL
), scopes AS (
    SELECT 'alarm_id' AS scope_field, alarm_id AS scope_value, count(*) AS seen FROM probe_messages GROUP BY ALL
    UNION ALL
    SELECT 'task_type_name', task_type_name, count(*) FROM probe_messages GROUP BY ALL
)
SELECT rule_id, coalesce(seen, 0) AS in_scope, hits, wins, last_hit_at,
       CASE WHEN hits = 0 THEN 'dead' WHEN wins = 0 THEN 'shadowed' ELSE 'live' END AS verdict
FROM stored_rules JOIN outcomes USING (rule_id) LEFT JOIN scopes USING (scope_field, scope_value)
