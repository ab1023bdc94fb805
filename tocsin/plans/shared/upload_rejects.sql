-- The payloads and elements that hold no message.
SELECT shard, log_offset, item, received_at, 'not_object' AS reason, payload FROM ${upload_elements} WHERE NOT is_object
UNION ALL
SELECT DISTINCT shard, log_offset, -1, received_at, if(json_valid(payload), 'not_array', 'malformed'), payload
FROM upload_batches
WHERE NOT regexp_full_match(payload, '[ \t\r\n]*')
  AND json_type(CASE WHEN json_valid(payload) THEN payload END) IS DISTINCT FROM 'ARRAY'
