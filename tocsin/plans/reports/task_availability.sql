WITH spans AS (
    SELECT id AS task_id, is_alarm, test_time AS from_ms,
           least(lead(test_time) OVER (PARTITION BY id ORDER BY test_time, seq),
                 test_time + 60000 * if(interval_min > 0, interval_min, 10)) AS to_ms
    FROM ${matched_messages} m LEFT JOIN probe_tasks t ON t.task_id = m.id
    WHERE id IS NOT NULL AND test_time > 0
), pieces AS (
    SELECT *, least(to_ms, day_ms + 86400000) - greatest(from_ms, day_ms) AS covered
    FROM (SELECT *, unnest(range(from_ms // 86400000 * 86400000, to_ms, 86400000)) AS day_ms FROM spans)
    WHERE to_ms > from_ms
)
SELECT task_id, day_ms, sum(covered)::BIGINT AS observed_ms, sum(if(is_alarm, covered, 0))::BIGINT AS alarm_ms,
       (observed_ms - alarm_ms) / observed_ms AS availability
FROM pieces
GROUP BY task_id, day_ms
