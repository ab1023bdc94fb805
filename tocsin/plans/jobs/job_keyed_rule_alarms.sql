WITH replacements AS (
    SELECT modified_at, max(file_name) AS file_name FROM ${threshold_files} GROUP BY ALL
), messages AS (
    SELECT * FROM ${upload_messages} ASOF LEFT JOIN replacements ON received_at >= modified_at
)
SELECT shard, log_offset, item, h.file_name, id, task_type_name, alarm_id, test_time,
       coalesce(detail, alarm_info_detail) AS alarm_info_detail
FROM messages LEFT JOIN ${file_hits} h USING (shard, log_offset, item, file_name)
WHERE has_detail OR detail IS NOT NULL
