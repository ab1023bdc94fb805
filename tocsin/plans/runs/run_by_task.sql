WITH alarms AS (
    SELECT task_id, seq, test_time, CASE WHEN t.interval_min > 0 THEN t.interval_min ELSE 10 END AS interval_min
    FROM alarm_feed LEFT JOIN probe_tasks t USING (task_id)
    WHERE strategy = 'count' AND task_id IS NOT NULL AND test_time IS NOT NULL
)
SELECT task_id, seq AS fired_seq, interval_min, test_time - lag(test_time, 2) OVER arrivals AS span_ms,
       list(seq) OVER (arrivals ROWS 2 PRECEDING) AS seqs
FROM alarms
WINDOW arrivals AS (PARTITION BY task_id ORDER BY seq)
QUALIFY span_ms < 240000 * interval_min
