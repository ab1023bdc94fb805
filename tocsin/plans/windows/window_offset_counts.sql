WITH shapes(shape, size, slide, shift) AS (
    VALUES ('short', 5000, 3000, -1000), ('local_day', 86400000, 86400000, -28800000)
), placed AS (
    SELECT *, shift + (floor((test_time - shift) / slide)::BIGINT - back) * slide AS start_ms
    FROM ${timed_alarms}, shapes, range(2) steps(back)
)
SELECT shape, alarm_id, start_ms, start_ms + size AS end_ms, count(*) AS alarm_count,
       count(DISTINCT task_id) AS task_count
FROM placed
WHERE test_time < start_ms + size
GROUP BY ALL
