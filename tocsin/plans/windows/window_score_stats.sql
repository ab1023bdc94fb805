SELECT alarm_id, five_minutes AS start_ms, count(*) AS alarm_count, count(DISTINCT task_id) AS task_count,
       avg(score) FILTER (isfinite(score)) AS mean_score,
       median(score) FILTER (isfinite(score)) AS median_score,
       max(score) FILTER (isfinite(score)) AS max_score,
       (list(task_id ORDER BY score DESC, seq) FILTER (isfinite(score)))[1] AS worst_task_id
FROM ${timed_alarms}
GROUP BY ALL
