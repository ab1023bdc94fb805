-- The handed-in alarms with a template and a time, each with its five-minute window and the newest time before it.
SELECT *, test_time - (test_time % 300000 + 300000) % 300000 AS five_minutes,
       max(test_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ms
FROM alarm_feed
WHERE alarm_id IS NOT NULL AND test_time IS NOT NULL
