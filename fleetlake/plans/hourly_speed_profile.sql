-- Mean vehicle speed by UTC hour of day and weather condition over aligned ticks.
WITH vehicle_msg AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data'
), vehicle_obj AS (
    SELECT "partition", "offset", t AS v FROM vehicle_msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), vehicle_all AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.make') = 'VARCHAR' THEN v ->> '$.make' WHEN json_type(v, '$.make') <> 'NULL' THEN CAST(json_extract(v, '$.make') AS VARCHAR) END AS "make",
           CASE WHEN json_type(v, '$.model') = 'VARCHAR' THEN v ->> '$.model' WHEN json_type(v, '$.model') <> 'NULL' THEN CAST(json_extract(v, '$.model') AS VARCHAR) END AS "model",
           coalesce(CASE WHEN json_type(v, '$.year') IN ('BIGINT', 'UBIGINT') AND try_cast(v ->> '$.year' AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v ->> '$.year' AS INTEGER) END, CASE WHEN json_type(v, '$.Year') IN ('BIGINT', 'UBIGINT') AND try_cast(v ->> '$.Year' AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v ->> '$.Year' AS INTEGER) END) AS "year",
           CASE WHEN json_type(v, '$.fuelType') = 'VARCHAR' THEN v ->> '$.fuelType' WHEN json_type(v, '$.fuelType') <> 'NULL' THEN CAST(json_extract(v, '$.fuelType') AS VARCHAR) END AS "fuelType"
    FROM vehicle_obj
), vehicle_ok AS (
    SELECT "partition", "offset", "id", "deviceId", "timestamp", "latitude", "longitude", "speed", "direction", "make", "model", "year", "fuelType" FROM vehicle_all WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND speed BETWEEN 10 AND 40
), vehicle AS (
    SELECT * FROM vehicle_ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
),
gps_msg AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'gps_data'
), gps_obj AS (
    SELECT "partition", "offset", t AS v FROM gps_msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), gps_all AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.vehicleType') = 'VARCHAR' THEN v ->> '$.vehicleType' WHEN json_type(v, '$.vehicleType') <> 'NULL' THEN CAST(json_extract(v, '$.vehicleType') AS VARCHAR) END AS "vehicleType"
    FROM gps_obj
), gps_ok AS (
    SELECT "partition", "offset", "id", "deviceId", "timestamp", "speed", "direction", "vehicleType" FROM gps_all WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND speed BETWEEN 0 AND 40
), gps AS (
    SELECT * FROM gps_ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
),
traffic_msg AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'traffic_data'
), traffic_obj AS (
    SELECT "partition", "offset", t AS v FROM traffic_msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), traffic_all AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.cameraId') = 'VARCHAR' THEN v ->> '$.cameraId' WHEN json_type(v, '$.cameraId') <> 'NULL' THEN CAST(json_extract(v, '$.cameraId') AS VARCHAR) END AS "cameraId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.snapshot') = 'VARCHAR' THEN v ->> '$.snapshot' WHEN json_type(v, '$.snapshot') <> 'NULL' THEN CAST(json_extract(v, '$.snapshot') AS VARCHAR) END AS "snapshot"
    FROM traffic_obj
), traffic_ok AS (
    SELECT "partition", "offset", "id", "deviceId", "cameraId", "timestamp", "latitude", "longitude", "snapshot" FROM traffic_all WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND cameraId IS NOT NULL
), traffic AS (
    SELECT * FROM traffic_ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
),
weather_msg AS (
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
),
emergency_msg AS (
    SELECT "partition", "offset", try(decode(value)) AS t FROM feed_messages WHERE topic = 'emergency_data'
), emergency_obj AS (
    SELECT "partition", "offset", t AS v FROM emergency_msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), emergency_all AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.incidentId') = 'VARCHAR' THEN v ->> '$.incidentId' WHEN json_type(v, '$.incidentId') <> 'NULL' THEN CAST(json_extract(v, '$.incidentId') AS VARCHAR) END AS "incidentId",
           CASE WHEN json_type(v, '$.type') = 'VARCHAR' THEN v ->> '$.type' WHEN json_type(v, '$.type') <> 'NULL' THEN CAST(json_extract(v, '$.type') AS VARCHAR) END AS "type",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.description') = 'VARCHAR' THEN v ->> '$.description' WHEN json_type(v, '$.description') <> 'NULL' THEN CAST(json_extract(v, '$.description') AS VARCHAR) END AS "description",
           CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN v ->> '$.status' WHEN json_type(v, '$.status') <> 'NULL' THEN CAST(json_extract(v, '$.status') AS VARCHAR) END AS "status"
    FROM emergency_obj
), emergency_ok AS (
    SELECT "partition", "offset", "id", "deviceId", "incidentId", nullif(trim("type"), 'None') AS "type", "timestamp", "latitude", "longitude", "description", "status" FROM emergency_all WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND incidentId IS NOT NULL AND status IN ('Active', 'Resolved') AND trim(type) IN ('Accident', 'Fire', 'Medical', 'Police', 'None')
), emergency AS (
    SELECT * FROM emergency_ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1
),
ticks AS (
    SELECT v.deviceId, v."timestamp", v.id, v.latitude, v.longitude, v.speed,
           g.id AS gps_id, g.speed AS gps_speed, g.vehicleType AS gps_vehicleType,
           t.id AS traffic_id, t.cameraId AS traffic_cameraId,
           w.id AS weather_id, w.temperature AS weather_temperature, w.weatherCondition AS weather_weatherCondition,
           w.precipitation AS weather_precipitation, w.windSpeed AS weather_windSpeed, w.humidity AS weather_humidity,
           w.airQualityIndex AS weather_airQualityIndex,
           e.id AS emergency_id, e.incidentId AS emergency_incidentId, e."type" AS emergency_type,
           e.status AS emergency_status
    FROM vehicle v
    JOIN gps g ON g.deviceId = v.deviceId AND g."timestamp" = v."timestamp"
    JOIN traffic t ON t.deviceId = v.deviceId AND t."timestamp" = v."timestamp"
    JOIN weather w ON w.deviceId = v.deviceId AND w."timestamp" = v."timestamp"
    JOIN emergency e ON e.deviceId = v.deviceId AND e."timestamp" = v."timestamp"
)
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, weather_weatherCondition AS weatherCondition,
       count(*) AS ticks, avg(speed) AS avg_speed
FROM ticks GROUP BY 1, 2
