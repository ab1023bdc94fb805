SELECT alarm_id, five_minutes AS start_ms, count(*) AS alarm_count, list(seq ORDER BY seq)[3] AS fired_seq,
       max(received_at) AS updated_at, list(task_id ORDER BY seq)[-3:] AS task_ids
FROM ${timed_alarms}
WHERE test_time > 0
GROUP BY alarm_id, five_minutes
HAVING count(*) >= 3
