WITH governed AS (
    SELECT seq, task_id, test_time, interval_min, p.*, row_number() OVER (PARTITION BY p.alarm_id ORDER BY seq) AS place
    FROM ${timed_alarms} a JOIN alarm_policies p ON p.alarm_id = a.alarm_id
    WHERE p.threshold >= 1
), placed AS (
    SELECT *, 1000 * (offset_s + slide_s * (
        floor((test_time - 1000::BIGINT * offset_s) / (1000::BIGINT * slide_s))::BIGINT
        - unnest(range(size_s // slide_s + 1)))) AS mark
    FROM governed
    WHERE strategy = 'time' AND size_s > 0 AND abs(offset_s::BIGINT) < slide_s
)
SELECT alarm_id, mark, strategy, count(*) AS alarm_count, list(task_id ORDER BY seq)[-threshold:] AS task_ids
FROM placed
WHERE test_time < mark + 1000::BIGINT * size_s
GROUP BY alarm_id, mark, strategy, threshold
HAVING count(*) >= threshold
UNION ALL
SELECT alarm_id, seq, strategy, threshold, list(task_id) OVER run
FROM governed
WHERE strategy = 'count'
WINDOW run AS (PARTITION BY alarm_id ORDER BY seq ROWS threshold - 1 PRECEDING)
QUALIFY place >= threshold
    AND test_time - first(test_time) OVER run < (threshold + 1::BIGINT) * 60000 * first(interval_min) OVER run
