WITH RECURSIVE alarms AS (
    SELECT alarm_id, seq, received_at, epoch_us(received_at) AS tick, count(*) OVER (PARTITION BY alarm_id) AS total,
           row_number() OVER (PARTITION BY alarm_id ORDER BY received_at, seq) AS place
    FROM ${matched_messages}
    WHERE is_alarm AND alarm_id IS NOT NULL AND test_time IS NOT NULL
), linked AS MATERIALIZED (
    SELECT a.*, coalesce(t.place, a.total + 1) AS next_opener
    FROM alarms a
    ASOF LEFT JOIN (SELECT alarm_id, tick, min(place) AS place FROM alarms GROUP BY ALL) t
        ON t.alarm_id = a.alarm_id AND a.tick + 5000000 <= t.tick
), openers AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT l.* FROM openers o JOIN linked l ON l.alarm_id = o.alarm_id AND l.place = o.next_opener
)
SELECT alarm_id, seq AS first_seq, received_at AS opened_at, next_opener - place AS alarm_count,
       '记录告警(' || alarm_id || ')设定时间内告警达到预期数' AS notice
FROM openers
WHERE alarm_count >= 3
