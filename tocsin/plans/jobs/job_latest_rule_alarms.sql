WITH hits AS (
    SELECT * FROM ${file_hits}
    WHERE file_name = (SELECT file_name FROM ${threshold_files} ORDER BY modified_at DESC, file_name DESC LIMIT 1)
)
SELECT shard, log_offset, item, file_name, id, task_type_name, alarm_id, test_time,
       coalesce(detail, alarm_info_detail) AS alarm_info_detail
FROM ${upload_messages} LEFT JOIN hits USING (shard, log_offset, item)
WHERE has_detail OR file_name IS NOT NULL
