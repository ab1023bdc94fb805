WITH windows AS (
    SELECT alarm_id, (floor(test_time / 1000)::BIGINT - back) * 1000 AS start_ms, count(*) AS alarm_count,
           arg_min(threshold, seq) AS threshold, list(task_id ORDER BY seq) AS ids
    FROM ${timed_alarms}, range(30) steps(back)
    WHERE strategy = 'time' AND threshold >= 1
    GROUP BY ALL
)
SELECT * EXCLUDE (ids), ids[-threshold:] AS task_ids FROM windows WHERE alarm_count >= threshold
