WITH delays AS (
    SELECT unnest([0, 1000, 10000, 60000, 600000, 3600000])::BIGINT AS delay_ms
), windows AS (
    SELECT delay_ms, alarm_id, five_minutes, count(*) AS total,
           count(*) FILTER (high_ms IS NULL OR five_minutes + 300000 + delay_ms > high_ms) AS kept
    FROM ${timed_alarms}, delays
    GROUP BY ALL
)
SELECT delay_ms, coalesce(sum(kept), 0)::BIGINT AS kept_alarms,
       coalesce(sum(total - kept), 0)::BIGINT AS dropped_alarms,
       count(*) FILTER (kept >= 3) AS notifications, count(*) FILTER (kept < 3 AND total >= 3) AS lost_notifications
FROM delays LEFT JOIN windows USING (delay_ms)
GROUP BY ALL
