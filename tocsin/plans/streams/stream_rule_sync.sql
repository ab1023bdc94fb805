SELECT id AS rule_id,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
       1::DOUBLE AS bound, coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警' AS detail_template,
       scanned_at AS last_scanned_at
FROM template_scans
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scanned_at DESC) = 1 AND delete_flag = 0
