WITH steps AS (
    SELECT *, coalesce(score <= lag(score) OVER arrivals, true) AS restarts
    FROM ${timed_alarms}
    WHERE isfinite(score)
    WINDOW arrivals AS (PARTITION BY alarm_id, five_minutes ORDER BY seq)
), streaks AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY alarm_id, five_minutes ORDER BY seq) AS streak FROM steps
), lengths AS (
    SELECT *, count(*) OVER (PARTITION BY alarm_id, five_minutes, streak) AS rise FROM streaks
)
SELECT alarm_id, five_minutes AS start_ms, count(*) AS alarm_count,
       list_reduce(list(score ORDER BY seq), lambda level, later: 0.8 * level + 0.2 * later) AS smoothed_score,
       max(rise) AS longest_rise
FROM lengths
GROUP BY alarm_id, five_minutes
