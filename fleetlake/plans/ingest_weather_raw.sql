-- Every weather_data message read with the fixed raw schema.
WITH raw_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'weather_data'
), raw AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' WHEN json_type(v, '$.location') <> 'NULL' THEN CAST(json_extract(v, '$.location') AS VARCHAR) END AS "location",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.temperature') = 'VARCHAR' THEN v ->> '$.temperature' WHEN json_type(v, '$.temperature') <> 'NULL' THEN CAST(json_extract(v, '$.temperature') AS VARCHAR) END AS "temperature",
           CASE WHEN json_type(v, '$.weatherCondition') = 'VARCHAR' THEN v ->> '$.weatherCondition' WHEN json_type(v, '$.weatherCondition') <> 'NULL' THEN CAST(json_extract(v, '$.weatherCondition') AS VARCHAR) END AS "weatherCondition",
           CASE WHEN json_type(v, '$.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.precipitation' AS DOUBLE) END AS "precipitation",
           CASE WHEN json_type(v, '$.windSpeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.windSpeed' AS DOUBLE) END AS "windSpeed",
           CASE WHEN json_type(v, '$.humidity') IN ('BIGINT', 'UBIGINT') AND try_cast(v ->> '$.humidity' AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v ->> '$.humidity' AS INTEGER) END AS "humidity",
           CASE WHEN json_type(v, '$.airQualityIndex') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.airQualityIndex' AS DOUBLE) END AS "airQualityIndex"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM raw_msg)
)
SELECT "id", "deviceId", "location", "timestamp", "temperature", "weatherCondition", "precipitation", "windSpeed", "humidity", "airQualityIndex" FROM raw
