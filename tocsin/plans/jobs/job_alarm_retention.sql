WITH alarms AS (
    SELECT *, received_day > max(received_day) OVER () - 3 AS kept
    FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM alarm_feed)
)
SELECT if(kept, 'alarm', 'summary') AS tier, received_day, alarm_id, min(seq) AS first_seq, count(*) AS alarm_count,
       max(score) FILTER (isfinite(score)) AS peak_score, last(alarm_info_detail ORDER BY seq) AS last_detail
FROM alarms
GROUP BY kept, received_day, alarm_id, if(kept, seq, NULL)
