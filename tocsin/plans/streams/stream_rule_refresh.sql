WITH dated AS (
    SELECT seq, alarm_id, scanned_at, delete_flag, t.task_type_name,
           CASE t.task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END AS value
    FROM probe_messages m
    ASOF JOIN (SELECT DISTINCT * FROM template_scans) t ON t.id = m.alarm_id AND m.received_at >= t.scanned_at
    WHERE alarm_info_detail IS NULL
)
SELECT seq, alarm_id,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
       scanned_at, coalesce(task_type_name, 'null') || '告警模板' || alarm_id || '数据存在告警' AS alarm_info_detail
FROM dated
WHERE delete_flag = 0 AND value > 1 AND NOT isnan(value)
UNION ALL
SELECT seq, alarm_id, NULL, NULL, alarm_info_detail FROM probe_messages WHERE alarm_info_detail IS NOT NULL
