-- Every gps_data message read with the fixed raw schema.
WITH raw_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'gps_data'
), raw AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.vehicleType') = 'VARCHAR' THEN v ->> '$.vehicleType' WHEN json_type(v, '$.vehicleType') <> 'NULL' THEN CAST(json_extract(v, '$.vehicleType') AS VARCHAR) END AS "vehicleType"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM raw_msg)
)
SELECT "id", "deviceId", "timestamp", "speed", "direction", "vehicleType" FROM raw
