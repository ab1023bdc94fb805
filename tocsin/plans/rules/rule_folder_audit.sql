SELECT coalesce(f.file_name, t.id || '.drl') AS file_name, t.id AS template_id,
       CASE WHEN f.file_name IS NULL THEN 'missing'
            WHEN t.id IS NULL THEN 'orphan'
            WHEN delete_flag IS DISTINCT FROM 0 THEN 'leftover'
            WHEN r.file_name IS NULL THEN 'unusable'
            WHEN keep_existing AND scope_field = 'alarm_id' AND scope_value = t.id AND bound = 1 AND metric =
                 CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END THEN 'ok'
            ELSE 'outdated' END AS finding
FROM rule_files f
LEFT JOIN ${threshold_files} r ON r.file_name = f.file_name
FULL JOIN alarm_templates t ON t.id || '.drl' = f.file_name
WHERE f.file_name IS NOT NULL OR delete_flag = 0
