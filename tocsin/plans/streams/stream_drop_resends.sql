SELECT seq, received_at, id, alarm_id, test_time
FROM probe_messages
QUALIFY coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
    PARTITION BY id, task_type_name, alarm_id, test_time, jitter, time_cost, dns_cost, alarm_info_detail
    ORDER BY received_at, seq) > 3600000000, true)
