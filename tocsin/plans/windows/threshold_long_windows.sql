WITH windows AS (
    SELECT size_min, alarm_id, (floor(test_time / 60000)::BIGINT - back) * 60000 AS start_ms, count(*) AS alarm_count,
           arg_min(threshold, seq) AS threshold, list(task_id ORDER BY seq) AS ids
    FROM ${timed_alarms}, (VALUES (5), (10), (30)) sizes(size_min), range(30) steps(back)
    WHERE strategy = 'time' AND threshold >= 1 AND back < size_min
    GROUP BY ALL
)
SELECT * EXCLUDE (ids), ids[:threshold] AS first_task_ids, ids[-threshold:] AS last_task_ids
FROM windows
WHERE alarm_count >= threshold
