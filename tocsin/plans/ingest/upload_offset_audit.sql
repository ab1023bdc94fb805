WITH records AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY shard ORDER BY log_offset) AS step
    FROM (SELECT shard, log_offset, payload, count(*) AS copies FROM upload_batches GROUP BY ALL)
)
SELECT shard, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(payload) - count(DISTINCT payload) AS retried_records
FROM records
GROUP BY shard
