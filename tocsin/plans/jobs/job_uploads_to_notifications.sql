WITH alarms AS (
    SELECT m.*
    FROM ${upload_messages} m
    ASOF LEFT JOIN (SELECT DISTINCT * FROM template_scans) t ON t.id = m.alarm_id AND m.received_at >= t.scanned_at
    WHERE has_detail OR (delete_flag = 0
        AND CASE t.task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END > 1)
)
SELECT alarm_id, test_time // 300000 * 300000 AS start_ms, count(*) AS alarm_count,
       list(id ORDER BY received_at, shard, log_offset, item)[-3:] AS task_ids
FROM alarms
WHERE alarm_id IS NOT NULL AND test_time > 0 AND regexp_full_match(id, '[+-]?[0-9]+') AND try_cast(id AS BIGINT) % 2 = 0
GROUP BY alarm_id, start_ms
HAVING count(*) >= 3
