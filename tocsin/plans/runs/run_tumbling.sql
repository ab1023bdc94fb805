WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY alarm_id ORDER BY seq) + 4) // 5 AS block_no
    FROM ${timed_alarms}
    WHERE strategy = 'count'
), blocks AS (
    SELECT alarm_id, block_no, max(seq) AS fired_seq, arg_min(interval_min, seq) AS interval_min,
           list(test_time ORDER BY seq) AS times, list(task_id ORDER BY seq) AS ids
    FROM numbered
    GROUP BY ALL
    HAVING count(*) = 5
)
SELECT alarm_id, block_no, fired_seq, times[3] - times[1] AS span_ms, ids[:3] AS task_ids
FROM blocks
WHERE span_ms < 240000 * interval_min
