WITH RECURSIVE alarms AS (
    SELECT alarm_id, seq, test_time, count(*) OVER (PARTITION BY alarm_id) AS total,
           row_number() OVER (PARTITION BY alarm_id ORDER BY test_time, seq) AS place
    FROM ${timed_alarms}
    WHERE test_time > 0 AND coalesce(high_ms, 0) <= test_time + 1000
), linked AS MATERIALIZED (
    SELECT a.*, coalesce(t.place, a.total + 1) AS next_opener
    FROM alarms a
    ASOF LEFT JOIN (SELECT alarm_id, test_time, min(place) AS place FROM alarms GROUP BY ALL) t
        ON t.alarm_id = a.alarm_id AND a.test_time + 5000 <= t.test_time
), openers AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT l.* FROM openers o JOIN linked l ON l.alarm_id = o.alarm_id AND l.place = o.next_opener
)
SELECT alarm_id, test_time AS start_ms, seq AS first_seq, next_opener - place AS alarm_count, alarm_count >= 3 AS fired
FROM openers
