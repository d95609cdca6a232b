-- Every message failing its feed's rules, with all its reasons.
WITH vehicle_q AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN v IS NULL THEN ['unparseable']
                ELSE list_sort(list_filter([CASE WHEN id IS NULL THEN 'missing_id' END, CASE WHEN deviceId IS NULL THEN 'missing_device' END, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' END, CASE WHEN latitude IS NULL THEN 'bad_location' END, CASE WHEN NOT coalesce(speed BETWEEN 10 AND 40, false) THEN 'bad_speed' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM (
        SELECT topic, "partition", "offset", value, v,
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
        FROM (SELECT topic, "partition", "offset", value,
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
              FROM (SELECT topic, "partition", "offset", value, try(decode(value)) AS t
                    FROM feed_messages WHERE topic = 'vehicle_data'))
    )
),
gps_q AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN v IS NULL THEN ['unparseable']
                ELSE list_sort(list_filter([CASE WHEN id IS NULL THEN 'missing_id' END, CASE WHEN deviceId IS NULL THEN 'missing_device' END, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' END, CASE WHEN NOT coalesce(speed BETWEEN 0 AND 40, false) THEN 'bad_speed' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM (
        SELECT topic, "partition", "offset", value, v,
               CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.speed' AS DOUBLE) END AS "speed",
           CASE WHEN json_type(v, '$.direction') = 'VARCHAR' THEN v ->> '$.direction' WHEN json_type(v, '$.direction') <> 'NULL' THEN CAST(json_extract(v, '$.direction') AS VARCHAR) END AS "direction",
           CASE WHEN json_type(v, '$.vehicleType') = 'VARCHAR' THEN v ->> '$.vehicleType' WHEN json_type(v, '$.vehicleType') <> 'NULL' THEN CAST(json_extract(v, '$.vehicleType') AS VARCHAR) END AS "vehicleType"
        FROM (SELECT topic, "partition", "offset", value,
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
              FROM (SELECT topic, "partition", "offset", value, try(decode(value)) AS t
                    FROM feed_messages WHERE topic = 'gps_data'))
    )
),
traffic_q AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN v IS NULL THEN ['unparseable']
                ELSE list_sort(list_filter([CASE WHEN id IS NULL THEN 'missing_id' END, CASE WHEN deviceId IS NULL THEN 'missing_device' END, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' END, CASE WHEN latitude IS NULL THEN 'bad_location' END, CASE WHEN cameraId IS NULL THEN 'bad_cameraId' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM (
        SELECT topic, "partition", "offset", value, v,
               CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.cameraId') = 'VARCHAR' THEN v ->> '$.cameraId' WHEN json_type(v, '$.cameraId') <> 'NULL' THEN CAST(json_extract(v, '$.cameraId') AS VARCHAR) END AS "cameraId",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.snapshot') = 'VARCHAR' THEN v ->> '$.snapshot' WHEN json_type(v, '$.snapshot') <> 'NULL' THEN CAST(json_extract(v, '$.snapshot') AS VARCHAR) END AS "snapshot"
        FROM (SELECT topic, "partition", "offset", value,
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
              FROM (SELECT topic, "partition", "offset", value, try(decode(value)) AS t
                    FROM feed_messages WHERE topic = 'traffic_data'))
    )
),
weather_q AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN v IS NULL THEN ['unparseable']
                ELSE list_sort(list_filter([CASE WHEN id IS NULL THEN 'missing_id' END, CASE WHEN deviceId IS NULL THEN 'missing_device' END, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' END, CASE WHEN latitude IS NULL THEN 'bad_location' END, CASE WHEN NOT coalesce(temperature BETWEEN -5 AND 28, false) THEN 'bad_temperature' END, CASE WHEN NOT coalesce(weatherCondition IN ('Sunny', 'Cloudy', 'Rain', 'Snow'), false) THEN 'bad_weatherCondition' END, CASE WHEN NOT coalesce(precipitation BETWEEN 0 AND 25, false) THEN 'bad_precipitation' END, CASE WHEN NOT coalesce(windSpeed BETWEEN 0 AND 100, false) THEN 'bad_windSpeed' END, CASE WHEN NOT coalesce(humidity BETWEEN 0 AND 100, false) THEN 'bad_humidity' END, CASE WHEN NOT coalesce(airQualityIndex BETWEEN 0 AND 500, false) THEN 'bad_airQualityIndex' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM (
        SELECT topic, "partition", "offset", value, v,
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
        FROM (SELECT topic, "partition", "offset", value,
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
              FROM (SELECT topic, "partition", "offset", value, try(decode(value)) AS t
                    FROM feed_messages WHERE topic = 'weather_data'))
    )
),
emergency_q AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN v IS NULL THEN ['unparseable']
                ELSE list_sort(list_filter([CASE WHEN id IS NULL THEN 'missing_id' END, CASE WHEN deviceId IS NULL THEN 'missing_device' END, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' END, CASE WHEN latitude IS NULL THEN 'bad_location' END, CASE WHEN incidentId IS NULL THEN 'bad_incidentId' END, CASE WHEN NOT coalesce(trim("type") IN ('Accident', 'Fire', 'Medical', 'Police', 'None'), false) THEN 'bad_type' END, CASE WHEN NOT coalesce(status IN ('Active', 'Resolved'), false) THEN 'bad_status' END], lambda x: x IS NOT NULL)) END AS reasons
    FROM (
        SELECT topic, "partition", "offset", value, v,
               CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.incidentId') = 'VARCHAR' THEN v ->> '$.incidentId' WHEN json_type(v, '$.incidentId') <> 'NULL' THEN CAST(json_extract(v, '$.incidentId') AS VARCHAR) END AS "incidentId",
           CASE WHEN json_type(v, '$.type') = 'VARCHAR' THEN v ->> '$.type' WHEN json_type(v, '$.type') <> 'NULL' THEN CAST(json_extract(v, '$.type') AS VARCHAR) END AS "type",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[0]' AS DOUBLE) END AS "latitude",
           CASE WHEN json_type(v, '$.location') = 'ARRAY' AND json_array_length(v, '$.location') = 2 AND json_type(v, '$.location[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(v, '$.location[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v ->> '$.location[1]' AS DOUBLE) END AS "longitude",
           CASE WHEN json_type(v, '$.description') = 'VARCHAR' THEN v ->> '$.description' WHEN json_type(v, '$.description') <> 'NULL' THEN CAST(json_extract(v, '$.description') AS VARCHAR) END AS "description",
           CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN v ->> '$.status' WHEN json_type(v, '$.status') <> 'NULL' THEN CAST(json_extract(v, '$.status') AS VARCHAR) END AS "status"
        FROM (SELECT topic, "partition", "offset", value,
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
              FROM (SELECT topic, "partition", "offset", value, try(decode(value)) AS t
                    FROM feed_messages WHERE topic = 'emergency_data'))
    )
),
quarantine AS (
    SELECT * FROM vehicle_q WHERE len(reasons) > 0
    UNION ALL
    SELECT * FROM gps_q WHERE len(reasons) > 0
    UNION ALL
    SELECT * FROM traffic_q WHERE len(reasons) > 0
    UNION ALL
    SELECT * FROM weather_q WHERE len(reasons) > 0
    UNION ALL
    SELECT * FROM emergency_q WHERE len(reasons) > 0
)
SELECT topic, "partition", "offset", value, reasons FROM quarantine
