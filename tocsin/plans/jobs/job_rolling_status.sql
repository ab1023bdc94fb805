WITH framed AS (
    SELECT *, list(id) OVER (PARTITION BY alarm_id ORDER BY seq ROWS 2 PRECEDING) AS ids
    FROM ${matched_messages}
    WHERE is_alarm AND alarm_id IS NOT NULL
)
SELECT seq, alarm_id, received_at AS event_time, len(ids) = 3 AS fired, if(fired, ids, []) AS task_ids,
       if(fired,
          printf('总数为：3task_id为==》[%s, %s, %s]alarm_id为==》%s',
                 coalesce(ids[1], 'null'), coalesce(ids[2], 'null'), coalesce(ids[3], 'null'), alarm_id),
          '未达到告警数据不报警~~~~') AS notice
FROM framed
