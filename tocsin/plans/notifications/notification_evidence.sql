SELECT seq, a.alarm_id, five_minutes AS start_ms, task_id, task_type_name,
       row_number() OVER (members ORDER BY seq) AS place, count(*) OVER members AS alarm_count,
       place > alarm_count - arg_min(threshold, seq) OVER members AS listed
FROM ${timed_alarms} a LEFT JOIN probe_tasks USING (task_id)
WHERE strategy = 'time' AND threshold >= 1
WINDOW members AS (PARTITION BY a.alarm_id, five_minutes)
QUALIFY alarm_count >= arg_min(threshold, seq) OVER members
