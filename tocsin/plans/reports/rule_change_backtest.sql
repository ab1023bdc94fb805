SELECT alarm_id, count(*) AS message_count, count(*) FILTER (was_alarm AND is_alarm) AS kept,
       count(*) FILTER (is_alarm AND NOT was_alarm) AS gained, count(*) FILTER (was_alarm AND NOT is_alarm) AS lost,
       count(DISTINCT id) FILTER (was_alarm <> is_alarm) AS affected_tasks
FROM (SELECT *, seq IN (SELECT seq FROM ${rule_hits}) AS was_alarm FROM ${matched_messages})
WHERE alarm_id IS NOT NULL AND alarm_info_detail IS NULL
GROUP BY ALL
