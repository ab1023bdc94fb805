WITH alarms AS (
    SELECT * FROM ${timed_alarms} WHERE strategy = 'time'
), fired AS (
    SELECT alarm_id, (floor(test_time / 1000)::BIGINT - back) * 1000 AS mark, count(*) AS held
    FROM alarms, range(30) steps(back)
    GROUP BY ALL
    HAVING held >= 3
), stepped AS (
    SELECT *, mark - lag(mark) OVER (PARTITION BY alarm_id ORDER BY mark) AS step FROM fired
), periods AS (
    SELECT alarm_id, min(mark) AS start_ms, max(mark) + 30000 AS end_ms,
           count(*) AS window_count, max(held) AS peak_count
    FROM (SELECT *, count(*) FILTER (step > 30000) OVER (PARTITION BY alarm_id ORDER BY mark) AS burst FROM stepped)
    GROUP BY alarm_id, burst
)
SELECT p.*, count(*) AS alarm_count
FROM periods p JOIN alarms a ON a.alarm_id = p.alarm_id AND test_time >= start_ms AND test_time < end_ms
GROUP BY ALL
