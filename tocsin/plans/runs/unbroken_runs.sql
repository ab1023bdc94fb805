WITH ordered AS (
    SELECT *, count(*) FILTER (value <= 1) OVER history AS run, lead(test_time) OVER history AS next_ms,
           row_number() OVER history AS place
    FROM ${matched_messages}
    WHERE id IS NOT NULL AND test_time IS NOT NULL AND value IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY test_time, seq)
)
SELECT id AS task_id, arg_min(seq, place) AS first_seq, min(test_time) AS start_ms,
       list(test_time ORDER BY place)[3] AS raised_ms, arg_max_null(next_ms, place) AS cleared_ms,
       count(*) AS run_length, max(value) AS peak
FROM ordered
WHERE value > 1
GROUP BY id, run
HAVING count(*) >= 3
