-- Per topic: messages with an event time, those later than the 2-minute watermark, largest lag.
WITH msg AS (
    SELECT topic, "timestamp" AS arrived, try(decode(value)) AS t FROM feed_messages
), ev AS (
    SELECT topic, arrived,
           CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.timestamp') = 'VARCHAR'
                THEN try_strptime(t ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
           END AS event_time
    FROM msg
), lag AS (
    SELECT topic, (epoch_us(arrived) - epoch_us(event_time)) / 1000000.0 AS lag
    FROM ev WHERE event_time IS NOT NULL
)
SELECT topic, count(*) AS timed, count(*) FILTER (WHERE lag > 120) AS late, max(lag) AS max_lag_seconds
FROM lag
GROUP BY topic
