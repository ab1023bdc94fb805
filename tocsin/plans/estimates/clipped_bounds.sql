WITH RECURSIVE readings AS MATERIALIZED (
    SELECT alarm_id, value FROM ${matched_messages} WHERE isfinite(value) AND value > 0
), steps AS (
    SELECT alarm_id, count(*) AS value_count, count(*) AS kept_count, 0 AS rounds, avg(value) AS normal_mean,
           avg(value) + 3 * stddev_pop(value) AS proposed_bound, max(value) AS top
    FROM readings
    GROUP BY ALL
    HAVING count(*) >= 30
    UNION ALL
    SELECT alarm_id, value_count, count(*), rounds + 1, avg(value), avg(value) + 3 * stddev_pop(value), max(value)
    FROM steps JOIN readings USING (alarm_id)
    WHERE rounds < 30 AND top > proposed_bound + 1e-9 AND value <= proposed_bound + 1e-9
    GROUP BY ALL
)
SELECT * EXCLUDE (top) FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY alarm_id)
