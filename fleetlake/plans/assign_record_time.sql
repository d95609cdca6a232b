-- Record time: the value's event-time field when usable, else the broker time.
WITH msg AS (
    SELECT topic, "partition", "offset", "timestamp" AS arrived, try(decode(value)) AS t FROM feed_messages
), ev AS (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.timestamp') = 'VARCHAR'
                   THEN try_strptime(t ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
              END AS event_time
    FROM msg
)
SELECT topic, "partition", "offset", coalesce(event_time, timezone('UTC', arrived)) AS record_time,
       CASE WHEN event_time IS NOT NULL THEN 'field' ELSE 'broker' END AS time_source
FROM ev
