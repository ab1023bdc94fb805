WITH states AS (
    SELECT DISTINCT *,
           CASE WHEN delete_flag = 0 THEN coalesce('type ' || task_type_name, 'no type') ELSE 'off' END AS state
    FROM template_scans
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY scanned_at)
)
SELECT id AS rule_id, scanned_at AS valid_from, lead(scanned_at) OVER (PARTITION BY id ORDER BY scanned_at) AS valid_to,
       task_type_name,
       CASE task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric
FROM changes
QUALIFY state <> 'off'
