SELECT alarm_id, five_minutes AS start_ms, count(*) AS alarm_count, list(task_id ORDER BY seq)[-3:] AS task_ids
FROM ${timed_alarms}
WHERE test_time > 0 AND coalesce(high_ms, 0) < five_minutes + 300000
GROUP BY alarm_id, five_minutes
HAVING count(*) >= 3
