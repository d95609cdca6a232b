-- Per device and day: messages per feed (repeats once) and first and last event.
WITH vehicle_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data'
), vehicle AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' WHEN json_type(v, '$.location') <> 'NULL' THEN CAST(json_extract(v, '$.location') AS VARCHAR) END AS "location",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.make') = 'VARCHAR' THEN v ->> '$.make' WHEN json_type(v, '$.make') <> 'NULL' THEN CAST(json_extract(v, '$.make') AS VARCHAR) END AS "make",
           CASE WHEN json_type(v, '$.model') = 'VARCHAR' THEN v ->> '$.model' WHEN json_type(v, '$.model') <> 'NULL' THEN CAST(json_extract(v, '$.model') AS VARCHAR) END AS "model",
           CASE WHEN json_type(v, '$.year') IN ('BIGINT', 'UBIGINT') AND try_cast(v ->> '$.year' AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(v ->> '$.year' AS INTEGER) END AS "year",
           CASE WHEN json_type(v, '$.fuelType') = 'VARCHAR' THEN v ->> '$.fuelType' WHEN json_type(v, '$.fuelType') <> 'NULL' THEN CAST(json_extract(v, '$.fuelType') AS VARCHAR) END AS "fuelType"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM vehicle_msg)
),
gps_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'gps_data'
), gps AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.vehicleType') = 'VARCHAR' THEN v ->> '$.vehicleType' WHEN json_type(v, '$.vehicleType') <> 'NULL' THEN CAST(json_extract(v, '$.vehicleType') AS VARCHAR) END AS "vehicleType"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM gps_msg)
),
traffic_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'traffic_data'
), traffic AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.cameraId') = 'VARCHAR' THEN v ->> '$.cameraId' WHEN json_type(v, '$.cameraId') <> 'NULL' THEN CAST(json_extract(v, '$.cameraId') AS VARCHAR) END AS "cameraId",
           CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' WHEN json_type(v, '$.location') <> 'NULL' THEN CAST(json_extract(v, '$.location') AS VARCHAR) END AS "location",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.vehicleType') = 'VARCHAR' THEN v ->> '$.vehicleType' WHEN json_type(v, '$.vehicleType') <> 'NULL' THEN CAST(json_extract(v, '$.vehicleType') AS VARCHAR) END AS "vehicleType"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM traffic_msg)
),
weather_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'weather_data'
), weather AS (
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
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM weather_msg)
),
emergency_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'emergency_data'
), emergency AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.incidentId') = 'VARCHAR' THEN v ->> '$.incidentId' WHEN json_type(v, '$.incidentId') <> 'NULL' THEN CAST(json_extract(v, '$.incidentId') AS VARCHAR) END AS "incidentId",
           CASE WHEN json_type(v, '$.type') = 'VARCHAR' THEN v ->> '$.type' WHEN json_type(v, '$.type') <> 'NULL' THEN CAST(json_extract(v, '$.type') AS VARCHAR) END AS "type",
           CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' WHEN json_type(v, '$.location') <> 'NULL' THEN CAST(json_extract(v, '$.location') AS VARCHAR) END AS "location",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.description') = 'VARCHAR' THEN v ->> '$.description' WHEN json_type(v, '$.description') <> 'NULL' THEN CAST(json_extract(v, '$.description') AS VARCHAR) END AS "description",
           CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN v ->> '$.status' WHEN json_type(v, '$.status') <> 'NULL' THEN CAST(json_extract(v, '$.status') AS VARCHAR) END AS "status"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM emergency_msg)
),
stacked AS (
    SELECT 'vehicle_data' AS topic, id, deviceId, "timestamp" FROM vehicle
    UNION ALL
    SELECT 'gps_data' AS topic, id, deviceId, "timestamp" FROM gps
    UNION ALL
    SELECT 'traffic_data' AS topic, id, deviceId, "timestamp" FROM traffic
    UNION ALL
    SELECT 'weather_data' AS topic, id, deviceId, "timestamp" FROM weather
    UNION ALL
    SELECT 'emergency_data' AS topic, id, deviceId, "timestamp" FROM emergency
),
per_message AS (
    SELECT deviceId, CAST("timestamp" AS DATE) AS day, topic, id, count(*) AS copies,
           min("timestamp") AS first, max("timestamp") AS last
    FROM stacked WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT deviceId, day,
       CAST(coalesce(sum(CASE WHEN topic = 'vehicle_data' THEN CASE WHEN id IS NULL THEN copies ELSE 1 END END), 0) AS BIGINT) AS vehicle,
       CAST(coalesce(sum(CASE WHEN topic = 'gps_data' THEN CASE WHEN id IS NULL THEN copies ELSE 1 END END), 0) AS BIGINT) AS gps,
       CAST(coalesce(sum(CASE WHEN topic = 'traffic_data' THEN CASE WHEN id IS NULL THEN copies ELSE 1 END END), 0) AS BIGINT) AS traffic,
       CAST(coalesce(sum(CASE WHEN topic = 'weather_data' THEN CASE WHEN id IS NULL THEN copies ELSE 1 END END), 0) AS BIGINT) AS weather,
       CAST(coalesce(sum(CASE WHEN topic = 'emergency_data' THEN CASE WHEN id IS NULL THEN copies ELSE 1 END END), 0) AS BIGINT) AS emergency,
       min(first) AS first_seen, max(last) AS last_seen
FROM per_message GROUP BY 1, 2
