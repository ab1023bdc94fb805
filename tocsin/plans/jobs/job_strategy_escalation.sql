WITH alarms AS (
    SELECT * FROM ${matched_messages} WHERE is_alarm AND alarm_id IS NOT NULL AND test_time > 0
), runs AS (
    SELECT alarm_id, seq, row_number() OVER arrivals AS place, list(id) OVER ahead AS ids,
           list(test_time) OVER ahead AS times
    FROM alarms
    WHERE parity = 1
    WINDOW arrivals AS (PARTITION BY alarm_id ORDER BY seq),
           ahead AS (PARTITION BY alarm_id ORDER BY seq ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
SELECT 'time' AS kind, alarm_id, (test_time // 1000 - back) * 1000 AS mark, list(id ORDER BY seq)[-3:] AS task_ids
FROM alarms, range(30) steps(back)
WHERE parity = 0
GROUP BY alarm_id, mark
HAVING count(*) >= 3
UNION ALL
SELECT 'one', alarm_id, seq, ids[:1] FROM runs
UNION ALL
SELECT 'three', alarm_id, seq, ids[:3] FROM runs WHERE place % 5 = 1 AND len(ids) = 5 AND times[3] - times[1] < 2400000
UNION ALL
SELECT 'five', alarm_id, seq, ids FROM runs WHERE times[5] - times[1] < 3600000
