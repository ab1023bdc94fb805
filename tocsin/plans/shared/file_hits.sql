-- Every pair of an uploaded message and a threshold file that hits it.
SELECT shard, log_offset, item, r.file_name, r.text || if(r.appends_id, coalesce(m.id, 'null'), '') AS detail
FROM ${upload_messages} m
JOIN ${upload_fields} f USING (shard, log_offset, item)
JOIN ${threshold_files} r ON f.name = r.metric
WHERE r.scope_value = if(r.scope_field = 'alarm_id', m.alarm_id, m.task_type_name)
  AND f.number > r.bound AND NOT (r.keep_existing AND m.has_detail)
