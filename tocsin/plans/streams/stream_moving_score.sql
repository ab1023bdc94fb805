SELECT seq, task_id, min(seq) OVER frame AS first_seq, count(*) OVER frame AS sample_count,
       avg(score) OVER frame AS mean_score
FROM alarm_feed
WHERE task_id IS NOT NULL AND isfinite(score)
WINDOW frame AS (PARTITION BY task_id ORDER BY seq ROWS 4 PRECEDING)
