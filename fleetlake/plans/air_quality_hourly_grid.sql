-- Hourly air quality on a 0.1-degree grid.
WITH weather_msg AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'weather_data'
), weather_obj AS (
    SELECT "partition", "offset", t AS v FROM weather_msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), weather_all AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.temperature' AS DOUBLE) END AS "temperature",
           CASE WHEN json_type(v, '$.weatherCondition') = 'VARCHAR' THEN v ->> '$.weatherCondition' WHEN json_type(v, '$.weatherCondition') <> 'NULL' THEN CAST(json_extract(v, '$.weatherCondition') AS VARCHAR) END AS "weatherCondition",
           CASE WHEN json_type(v, '$.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.precipitation' AS DOUBLE) END AS "precipitation",
           CASE WHEN json_type(v, '$.windSpeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.windSpeed' AS DOUBLE) END AS "windSpeed",
           CASE WHEN json_type(v, '$.humidity') IN ('BIGINT', 'UBIGINT') AND try_cast(v ->> '$.humidity' AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v ->> '$.humidity' AS INTEGER) END AS "humidity",
           CASE WHEN json_type(v, '$.airQualityIndex') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.airQualityIndex' AS DOUBLE) END AS "airQualityIndex"
    FROM weather_obj
), weather_ok AS (
    SELECT "partition", "offset", "id", "deviceId", "timestamp", "latitude", "longitude", "temperature", "weatherCondition", "precipitation", "windSpeed", "humidity", "airQualityIndex" FROM weather_all WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND temperature BETWEEN -5 AND 28 AND weatherCondition IN ('Sunny', 'Cloudy', 'Rain', 'Snow') AND precipitation BETWEEN 0 AND 25 AND windSpeed BETWEEN 0 AND 100 AND humidity BETWEEN 0 AND 100 AND airQualityIndex BETWEEN 0 AND 500
), weather AS (
    SELECT * FROM weather_ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
)
SELECT date_trunc('hour', "timestamp") AS "hour", floor(latitude * 10) / 10 AS cell_lat,
       floor(longitude * 10) / 10 AS cell_lon, count(*) AS readings, avg(airQualityIndex) AS avg_aqi,
       max(airQualityIndex) AS max_aqi
FROM weather GROUP BY 1, 2, 3
