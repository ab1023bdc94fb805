WITH shaped AS (
    SELECT a.*, p.alarm_id IS NULL AS defaulted, coalesce(size_s, 5) * 1000::BIGINT AS size,
           coalesce(slide_s, 3) * 1000::BIGINT AS slide, coalesce(offset_s, 0) * 1000::BIGINT AS shift
    FROM ${timed_alarms} a
    LEFT JOIN alarm_policies p ON p.alarm_id = a.alarm_id AND size_s > 0 AND abs(offset_s::BIGINT) < slide_s
), placed AS (
    SELECT *,
           shift + (floor((test_time - shift) / slide)::BIGINT - unnest(range(size // slide + 1))) * slide AS start_ms
    FROM shaped
)
SELECT alarm_id, start_ms, start_ms + size AS end_ms, defaulted, count(*) AS alarm_count,
       arg_max_null(alarm_info_detail, seq) AS last_detail
FROM placed
WHERE test_time < start_ms + size
GROUP BY ALL
