SELECT id AS rule_id, 98 AS priority, 'task_type_name' AS scope_field, task_type_name AS scope_value,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
       0::DOUBLE AS bound, false AS keep_existing,
       coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警' AS detail_template
FROM alarm_templates
WHERE delete_flag = 0
