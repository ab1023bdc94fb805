SELECT alarm_id, seq AS fired_seq, lag(seq, 4) OVER arrivals AS first_seq,
       test_time - lag(test_time, 4) OVER arrivals AS span_ms,
       list(task_id) OVER (arrivals ROWS 4 PRECEDING) AS task_ids
FROM ${timed_alarms}
WHERE strategy = 'count'
WINDOW arrivals AS (PARTITION BY alarm_id ORDER BY seq)
QUALIFY span_ms < 360000 * lag(interval_min, 4) OVER arrivals
