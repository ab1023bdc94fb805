-- Every uploaded message as a typed row.
SELECT shard, log_offset, item, received_at,
       max(text) FILTER (name = 'id') AS id,
       max(text) FILTER (name = 'task_type_name') AS task_type_name,
       max(text) FILTER (name = 'alarm_id') AS alarm_id,
       max(whole) FILTER (name = 'test_time') AS test_time,
       max(number) FILTER (name = 'jitter') AS jitter,
       max(number) FILTER (name = 'time_cost') AS time_cost,
       max(number) FILTER (name = 'dns_cost') AS dns_cost,
       max(text) FILTER (name = 'alarm_info_detail') AS alarm_info_detail,
       count(*) FILTER (name = 'alarm_info_detail') > 0 AS has_detail
FROM ${upload_elements} e LEFT JOIN ${upload_fields} f USING (shard, log_offset, item)
WHERE is_object
GROUP BY ALL
