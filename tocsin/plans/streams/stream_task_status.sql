SELECT id AS task_id, alarm_id, seq AS last_seq, test_time AS last_test_ms, is_alarm AS alarming,
       count(*) OVER task AS message_count, count(*) FILTER (is_alarm) OVER task AS alarm_count,
       max(test_time) FILTER (is_alarm) OVER task AS last_alarm_ms
FROM ${matched_messages}
WHERE id IS NOT NULL AND test_time IS NOT NULL
WINDOW task AS (PARTITION BY id)
QUALIFY row_number() OVER (task ORDER BY test_time DESC, seq DESC) = 1
