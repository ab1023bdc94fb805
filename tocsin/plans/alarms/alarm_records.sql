SELECT seq, id AS task_id, alarm_id, CASE WHEN m.alarm_info_detail IS NULL THEN alarm_id END AS rule_id,
       coalesce(m.alarm_info_detail, coalesce(template_type, 'null') || '告警模板' || alarm_id || '数据存在告警')
           AS alarm_info_detail,
       CASE WHEN m.alarm_info_detail IS NULL THEN value END AS score,
       CASE parity WHEN 0 THEN 'time' WHEN 1 THEN 'count' ELSE 'unknown' END AS strategy,
       5::BIGINT AS window_size, 3::BIGINT AS threshold, 10::BIGINT AS interval_min, test_time
FROM ${matched_messages} m
WHERE is_alarm
