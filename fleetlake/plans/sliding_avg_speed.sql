-- Per device and 10-minute window starting every 5 minutes: mean speed and readings.
WITH msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data'
), obj AS (
    SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM msg
), raw AS (
    SELECT CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId'
                WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR)
           END AS deviceId,
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
                THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M'])
           END AS ts,
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS speed
    FROM obj
), b AS (
    SELECT deviceId, speed, (epoch_us(ts) // 300000000) * 300000000 AS us FROM raw WHERE ts IS NOT NULL
), w AS (
    SELECT deviceId, speed, make_timestamp(us) AS window_start FROM b
    UNION ALL
    SELECT deviceId, speed, make_timestamp(us - 300000000) AS window_start FROM b
)
SELECT deviceId, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       avg(speed) AS avg_speed, count(*) AS readings
FROM w
GROUP BY deviceId, window_start
