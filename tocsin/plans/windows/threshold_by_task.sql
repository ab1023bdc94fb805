WITH windows AS (
    SELECT task_id, floor(test_time / 1800000)::BIGINT * 1800000 AS start_ms, count(*) AS alarm_count,
           arg_min(threshold, seq) AS threshold,
           list(seq ORDER BY seq) AS seqs, list(alarm_id ORDER BY seq) AS alarm_ids
    FROM alarm_feed
    WHERE strategy = 'time' AND threshold >= 1 AND task_id IS NOT NULL AND test_time IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (seqs[-threshold:] AS seqs, alarm_ids[-threshold:] AS alarm_ids)
FROM windows
WHERE alarm_count >= threshold
