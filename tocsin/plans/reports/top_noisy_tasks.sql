WITH ranked AS (
    SELECT alarm_id, row_number() OVER (PARTITION BY alarm_id ORDER BY count(*) DESC, task_id)::INTEGER AS place,
           task_id, count(*) AS alarm_count, count(*) / sum(count(*)) OVER (PARTITION BY alarm_id) AS share,
           max(received_at) AS last_alarm_at
    FROM alarm_feed
    WHERE alarm_id IS NOT NULL AND task_id IS NOT NULL
    GROUP BY alarm_id, task_id
)
SELECT r.*, task_type_name, interval_min FROM ranked r LEFT JOIN probe_tasks USING (task_id) WHERE place <= 5
