WITH settings AS (
    SELECT *
    FROM (VALUES ('alarm_id'), ('task_id')) a(keyed_by), (VALUES (5), (10), (30)) b(size_min),
         (VALUES (1), (3), (5)) c(threshold)
), fired AS (
    SELECT s.*, if(keyed_by = 'alarm_id', alarm_id, task_id) AS subject, floor(test_time / (size_min * 60000)) AS slot,
           count(*) AS held
    FROM ${timed_alarms}, settings s
    WHERE task_id IS NOT NULL
    GROUP BY ALL
    HAVING held >= s.threshold
), crowded AS (
    SELECT *, count(*) OVER (PARTITION BY keyed_by, size_min, threshold, slot) AS together FROM fired
)
SELECT keyed_by, size_min, threshold, count(subject) AS notifications, count(DISTINCT subject) AS notified_keys,
       coalesce(sum(held), 0)::BIGINT AS covered_alarms, coalesce(max(together), 0) AS peak_notifications
FROM settings LEFT JOIN crowded USING (keyed_by, size_min, threshold)
GROUP BY ALL
