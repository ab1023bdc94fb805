-- The timers that run out, each with the duration and threshold of the handed-in alarm that opened it.
WITH RECURSIVE alarms AS (
    SELECT *, interval_min * window_size * 100 AS duration,
           row_number() OVER (PARTITION BY alarm_id ORDER BY test_time, seq) AS place,
           count(*) OVER (PARTITION BY alarm_id) AS total
    FROM ${timed_alarms}
    WHERE interval_min * window_size > 0 AND threshold >= 1
), ticks AS (
    SELECT alarm_id, test_time, min(place) AS place FROM alarms GROUP BY ALL
), changes AS (
    SELECT alarm_id, place FROM alarms QUALIFY duration <> lag(duration) OVER (PARTITION BY alarm_id ORDER BY place)
), linked AS MATERIALIZED (
    SELECT a.*, coalesce(t.place, a.total + 1) AS after_expiry, least(after_expiry, c.place) AS next_opener
    FROM alarms a
    ASOF LEFT JOIN ticks t ON t.alarm_id = a.alarm_id AND a.test_time + a.duration <= t.test_time
    ASOF LEFT JOIN changes c ON c.alarm_id = a.alarm_id AND a.place < c.place
), openers AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT l.* FROM openers o JOIN linked l ON l.alarm_id = o.alarm_id AND l.place = o.next_opener
)
SELECT alarm_id, seq AS first_seq, test_time AS start_ms, test_time + duration AS end_ms,
       next_opener - place AS alarm_count, threshold, alarm_count >= threshold AS fired
FROM openers
WHERE next_opener = after_expiry
