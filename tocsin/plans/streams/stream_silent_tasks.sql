SELECT task_id, seq AS last_seq, received_at + to_minutes(2 * interval_min) AS silent_at,
       lead(received_at) OVER (PARTITION BY task_id ORDER BY received_at, seq) AS resumed_at
FROM probe_messages JOIN probe_tasks ON task_id = id AND interval_min > 0
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM probe_messages)) > silent_at
