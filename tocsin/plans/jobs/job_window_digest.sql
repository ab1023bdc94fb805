SELECT alarm_id, (test_time // 3000 - back) * 3000 AS start_ms, count(*) AS alarm_count,
       '信息统计：;' || string_agg(
           coalesce(alarm_info_detail, coalesce(template_type, 'null') || '告警模板' || alarm_id || '数据存在告警'),
           ';' ORDER BY seq) AS digest
FROM ${matched_messages}, range(2) steps(back)
WHERE is_alarm AND alarm_id IS NOT NULL AND test_time > 0 AND test_time < start_ms + 5000
GROUP BY alarm_id, start_ms
