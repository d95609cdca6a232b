-- Sightings and distinct vehicles per camera and hour.
WITH traffic_msg AS (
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
)
SELECT cameraId, date_trunc('hour', "timestamp") AS "hour", count(*) AS sightings,
       count(DISTINCT deviceId) AS vehicles
FROM traffic GROUP BY 1, 2
