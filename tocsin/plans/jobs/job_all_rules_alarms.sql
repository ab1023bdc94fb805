SELECT shard, log_offset, item, file_name, id, task_type_name, alarm_id, test_time,
       coalesce(detail, alarm_info_detail) AS alarm_info_detail
FROM ${upload_messages} LEFT JOIN ${file_hits} USING (shard, log_offset, item)
WHERE has_detail OR file_name IS NOT NULL
