WITH messages AS (SELECT *, count(*) OVER (PARTITION BY task_type_name) AS total FROM ${upload_messages})
SELECT task_type_name, name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       count(*) AS message_count, count(*) / max(total) AS share
FROM messages JOIN ${upload_fields} USING (shard, log_offset, item)
GROUP BY ALL
