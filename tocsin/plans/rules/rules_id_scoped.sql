SELECT id AS rule_id, 98 AS priority, 'alarm_id' AS scope_field, id AS scope_value,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
       1::DOUBLE AS bound, true AS keep_existing,
       coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警' AS detail_template
FROM alarm_templates
WHERE delete_flag = 0
