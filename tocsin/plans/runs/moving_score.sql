SELECT seq, alarm_id, count(*) OVER frame AS sample_count, avg(score) OVER frame AS mean_score
FROM alarm_feed
WHERE alarm_id IS NOT NULL AND isfinite(score)
WINDOW frame AS (PARTITION BY alarm_id ORDER BY seq ROWS 4 PRECEDING)
