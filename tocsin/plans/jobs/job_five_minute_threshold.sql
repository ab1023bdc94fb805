WITH fired AS (
    SELECT alarm_id, test_time // 300000 * 300000 AS start_ms, count(*) AS alarm_count,
           list(id ORDER BY seq)[-3:] AS task_ids
    FROM ${matched_messages}
    WHERE is_alarm AND alarm_id IS NOT NULL AND test_time > 0 AND parity = 0
    GROUP BY alarm_id, start_ms
    HAVING count(*) >= 3
)
SELECT *, '总数为：3task_id为==》[' || array_to_string(task_ids, ', ') || ']alarm_id为==》' || alarm_id AS notice FROM fired
