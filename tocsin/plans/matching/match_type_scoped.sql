SELECT seq, alarm_id, min(t.id) AS rule_id, count(t.id) AS hit_count,
       coalesce(m.task_type_name || '告警模板' || min(t.id) || '数据存在告警', m.alarm_info_detail) AS alarm_info_detail
FROM (
    SELECT *, CASE task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END AS value
    FROM probe_messages
) m
LEFT JOIN alarm_templates t
    ON t.task_type_name = CASE WHEN value > 0 AND NOT isnan(value) THEN m.task_type_name END AND delete_flag = 0
GROUP BY seq, alarm_id, m.task_type_name, m.alarm_info_detail
HAVING hit_count > 0 OR m.alarm_info_detail IS NOT NULL
