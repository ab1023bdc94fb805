WITH fired AS (
    SELECT alarm_id, five_minutes, count(*) OVER (PARTITION BY alarm_id) AS windows
    FROM ${timed_alarms}
    GROUP BY alarm_id, five_minutes
    HAVING count(*) >= 3
)
SELECT a.alarm_id AS alarm_id_a, b.alarm_id AS alarm_id_b, a.windows AS windows_a, b.windows AS windows_b,
       count(*) AS shared_windows, count(*) / (a.windows + b.windows - count(*)) AS similarity
FROM fired a JOIN fired b ON a.five_minutes = b.five_minutes AND a.alarm_id < b.alarm_id
GROUP BY a.alarm_id, b.alarm_id, a.windows, b.windows
