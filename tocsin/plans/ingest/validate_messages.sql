WITH checked AS (
    SELECT seq, m.id, alarm_id, list_filter([
        CASE WHEN try_cast(m.id AS BIGINT) IS NULL OR NOT regexp_full_match(m.id, '[+-]?[0-9]+') THEN 'bad_id' END,
        CASE WHEN coalesce(test_time, 0) <= 0 THEN 'bad_time' END,
        CASE WHEN t.id IS NULL THEN 'unknown_template' END,
        CASE WHEN t.id IS NOT NULL AND delete_flag IS DISTINCT FROM 0 THEN 'inactive_template' END,
        CASE WHEN t.id IS NOT NULL AND coalesce(isnan(
            CASE t.task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END
        ), true) THEN 'no_metric' END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM probe_messages m LEFT JOIN alarm_templates t ON t.id = m.alarm_id
)
SELECT * FROM checked WHERE len(faults) > 0
