WITH tried AS (
    SELECT t.id AS alarm_id, bound, m.id, value, floor(test_time / 300000) AS slot
    FROM (SELECT id, unnest([0, 0.5, 1, 1.5, 2, 3, 5])::DOUBLE AS bound FROM alarm_templates WHERE delete_flag = 0) t
    LEFT JOIN ${matched_messages} m ON m.alarm_id = t.id AND test_time IS NOT NULL AND value IS NOT NULL
)
SELECT alarm_id, bound, count(value) AS tested, count(*) FILTER (value > bound) AS alarm_count,
       count(DISTINCT id) FILTER (value > bound) AS task_count, count(DISTINCT slot) FILTER (held >= 3) AS notifications
FROM (SELECT *, count(*) FILTER (value > bound) OVER (PARTITION BY alarm_id, bound, slot) AS held FROM tried)
GROUP BY ALL
