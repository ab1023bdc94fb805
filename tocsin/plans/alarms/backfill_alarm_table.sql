WITH template_sets AS (
    SELECT DISTINCT 'old' AS age, id, task_type_name, delete_flag FROM template_scans
    WHERE scanned_at = (SELECT min(scanned_at) FROM template_scans)
    UNION ALL
    SELECT 'new', id, task_type_name, delete_flag FROM alarm_templates
), alarms AS (
    SELECT age, seq, alarm_id,
           CASE t.task_type_name WHEN 'HTTP' THEN 'dns_cost' WHEN 'DNS' THEN 'time_cost' ELSE 'jitter' END AS metric,
           CASE t.task_type_name WHEN 'HTTP' THEN dns_cost WHEN 'DNS' THEN time_cost ELSE jitter END AS score
    FROM probe_messages m JOIN template_sets t ON t.id = alarm_id AND delete_flag = 0
    WHERE alarm_info_detail IS NULL AND score > 1 AND NOT isnan(score)
)
SELECT seq, alarm_id,
       CASE WHEN o.metric IS NULL THEN 'inserted' WHEN n.metric IS NULL THEN 'retracted'
            WHEN o.metric <> n.metric THEN 'updated' ELSE 'unchanged' END AS outcome,
       coalesce(n.metric, o.metric) AS metric, coalesce(n.score, o.score) AS score
FROM (SELECT * FROM alarms WHERE age = 'old') o
FULL JOIN (SELECT * FROM alarms WHERE age = 'new') n USING (seq, alarm_id)
