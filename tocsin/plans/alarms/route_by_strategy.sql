SELECT seq, CASE WHEN strategy IN ('time', 'count') THEN strategy ELSE 'unknown' END AS branch,
       strategy, task_id, alarm_id, test_time, alarm_info_detail
FROM alarm_feed
