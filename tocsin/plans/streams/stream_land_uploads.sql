SELECT shard, make_timestamp(epoch_us(received_at))::DATE AS received_day, count(has_detail) AS message_count,
       count(reason) AS reject_count, count(DISTINCT id) AS task_count, max(log_offset) AS last_offset
FROM (SELECT * FROM ${upload_messages} UNION ALL BY NAME SELECT * FROM ${upload_rejects})
GROUP BY ALL
