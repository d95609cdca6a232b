-- Emergency reports and distinct incidents per type and status.
WITH emergency_msg AS (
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
)
SELECT "type", status, count(*) AS reports, count(DISTINCT incidentId) AS incidents FROM emergency GROUP BY "type", status
