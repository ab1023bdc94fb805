-- Every message with the value that its active template tests, and whether that makes it an alarm.
SELECT m.*, t.task_type_name AS template_type,
       CASE t.task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END AS reading,
       CASE WHEN t.id IS NOT NULL AND NOT isnan(reading) THEN reading END AS value,
       alarm_info_detail IS NOT NULL OR coalesce(value > 1, false) AS is_alarm,
       CASE WHEN regexp_full_match(m.id, '[+-]?[0-9]+') THEN abs(try_cast(m.id AS BIGINT) % 2) END AS parity
FROM probe_messages m LEFT JOIN alarm_templates t ON t.id = m.alarm_id AND t.delete_flag = 0
