SELECT seq, alarm_id, high_ms, high_ms - test_time AS lag_ms, five_minutes + 300000 <= high_ms AS missed_five_minute,
       (last_end <= high_ms)::INTEGER + (last_end - 3000 > test_time AND last_end - 3000 <= high_ms)::INTEGER
           AS missed_digest_windows
FROM (SELECT *, floor(test_time / 3000)::BIGINT * 3000 + 5000 AS last_end FROM ${timed_alarms})
WHERE test_time < high_ms
