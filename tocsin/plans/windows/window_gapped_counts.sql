SELECT alarm_id, floor(test_time / 3000)::BIGINT * 3000 AS start_ms, count(*) AS alarm_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ${timed_alarms}
WHERE test_time < start_ms + 2000
GROUP BY ALL
