WITH windows AS (
    SELECT alarm_id, five_minutes, min(seq) AS first_seq, count(*) AS alarm_count, arg_min(threshold, seq) AS needed,
           list(task_id ORDER BY seq) AS tasks
    FROM ${timed_alarms}
    WHERE strategy = 'time' AND threshold >= 1
    GROUP BY ALL
)
SELECT 'window' AS kind, alarm_id, first_seq, five_minutes AS start_ms, five_minutes + 300000 AS end_ms, alarm_count,
       needed AS threshold, tasks[-needed:] AS task_ids
FROM windows
WHERE alarm_count >= needed
UNION ALL
SELECT 'timer', alarm_id, first_seq, start_ms, end_ms, alarm_count, threshold, [] FROM ${own_timers} WHERE fired
