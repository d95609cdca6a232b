-- Per topic: messages, latest arrival, latest event time not after it, and the gap in seconds.
WITH msg AS (
    SELECT topic, "timestamp" AS arrived, try(decode(value)) AS t FROM feed_messages
), ev AS (
    SELECT topic, arrived,
           CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.timestamp') = 'VARCHAR'
                THEN try_strptime(t ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
           END AS event_time
    FROM msg
), latest AS (
    SELECT topic, count(*) AS messages, max(arrived) AS latest_arrival FROM ev GROUP BY topic
), fresh AS (
    SELECT l.topic, max(e.event_time) AS latest_event
    FROM latest l JOIN ev e ON e.topic = l.topic
    WHERE epoch_us(e.event_time) <= epoch_us(l.latest_arrival)
    GROUP BY l.topic
)
SELECT l.topic, l.messages, timezone('UTC', l.latest_arrival) AS latest_arrival, f.latest_event,
       (epoch_us(l.latest_arrival) - epoch_us(f.latest_event)) / 1000000.0 AS staleness_seconds
FROM latest l LEFT JOIN fresh f ON f.topic = l.topic
