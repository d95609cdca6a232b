-- Average speed per device since 2025-11-18 over the raw vehicle feed, every delivery counted.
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
)
SELECT deviceId, avg(speed) AS avg_speed
FROM raw
WHERE ts >= TIMESTAMP '2025-11-18 00:00:00'
GROUP BY deviceId
