WITH RECURSIVE candidates AS (
    SELECT *, row_number() OVER (PARTITION BY alarm_id ORDER BY test_time, seq) AS place,
           count(*) OVER (PARTITION BY alarm_id) AS total
    FROM (
        SELECT * FROM ${timed_alarms}
        QUALIFY test_time - lag(test_time, 2) OVER (PARTITION BY alarm_id ORDER BY test_time, seq) < 30000
    )
), linked AS MATERIALIZED (
    SELECT c.*, coalesce(t.place, c.total + 1) AS next_sent
    FROM candidates c
    ASOF LEFT JOIN (SELECT alarm_id, test_time, min(place) AS place FROM candidates GROUP BY ALL) t
        ON t.alarm_id = c.alarm_id AND c.test_time + 1800000 <= t.test_time
), sent AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT l.* FROM sent s JOIN linked l ON l.alarm_id = s.alarm_id AND l.place = s.next_sent
)
SELECT seq, alarm_id, task_id, test_time AS sent_ms, next_sent - place - 1 AS suppressed_count FROM sent
