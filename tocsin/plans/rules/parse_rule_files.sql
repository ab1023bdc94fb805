SELECT file_name,
       CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty' WHEN priority IS NULL THEN 'unsupported'
            ELSE 'ok' END AS status,
       priority, scope_field, scope_value, metric, bound, keep_existing,
       text || if(appends_id, '{id}', '') AS detail_template
FROM rule_files LEFT JOIN ${threshold_files} USING (file_name)
