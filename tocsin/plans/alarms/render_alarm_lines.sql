-- Holds for scores that print without an exponent; the others have a test of their own.
WITH texts AS (SELECT seq, coalesce(COLUMNS(* EXCLUDE (seq))::VARCHAR, 'null') FROM alarm_feed)
SELECT seq, printf(
    'AlarmMeta{任务id：''%s'', 告警id：''%s'', 输出告警详情：''%s'', 指标额度：%s, 告警策略：''%s'', '
    || '告警起始指标：%s, 告警跨度指标：%s, 测试时间：%s, 任务间隔：%s}',
    task_id, alarm_id, alarm_info_detail, replace(regexp_replace(score, '-?nan', 'NaN'), 'inf', 'Infinity'),
    strategy, window_size, threshold, test_time, interval_min) AS line
FROM texts
