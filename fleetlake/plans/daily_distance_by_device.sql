-- Kilometres per vehicle and day over hops of at most 5 minutes.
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
seq AS (
    SELECT deviceId, "timestamp", latitude, longitude,
           lag("timestamp") OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM vehicle WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)
)
SELECT deviceId, CAST("timestamp" AS DATE) AS day, sum(2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2))))) AS distance_km, count(*) AS hops
FROM seq WHERE pts IS NOT NULL AND (epoch_us("timestamp") - epoch_us(pts)) <= 300000000
GROUP BY 1, 2
