SELECT * FROM stored_rules WHERE rule_id NOT IN (SELECT id FROM alarm_templates)
UNION ALL
SELECT id, 98, 'alarm_id', id,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END, 1, true,
       coalesce(task_type_name, 'null') || '告警模板' || id || '数据存在告警',
       (SELECT coalesce(max(rule_version), 0) + 1 FROM stored_rules)
FROM alarm_templates
WHERE delete_flag = 0
