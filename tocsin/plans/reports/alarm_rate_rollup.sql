SELECT ['day_template', 'day', 'template', 'all'][grouping(received_day, alarm_id) + 1] AS grain,
       received_day, alarm_id, count(*) AS message_count, count(*) FILTER (is_alarm) AS alarm_count,
       count(DISTINCT id) FILTER (is_alarm) AS alarming_tasks, alarm_count / message_count AS alarm_rate
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM ${matched_messages})
WHERE alarm_id IS NOT NULL
GROUP BY CUBE (received_day, alarm_id)
HAVING count(*) > 0
