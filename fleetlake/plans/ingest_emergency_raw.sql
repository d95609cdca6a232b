-- Every emergency_data message read with the fixed raw schema.
WITH raw_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'emergency_data'
), raw AS (
    SELECT CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id' WHEN json_type(v, '$.id') <> 'NULL' THEN CAST(json_extract(v, '$.id') AS VARCHAR) END AS "id",
           CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN v ->> '$.deviceId' WHEN json_type(v, '$.deviceId') <> 'NULL' THEN CAST(json_extract(v, '$.deviceId') AS VARCHAR) END AS "deviceId",
           CASE WHEN json_type(v, '$.incidentId') = 'VARCHAR' THEN v ->> '$.incidentId' WHEN json_type(v, '$.incidentId') <> 'NULL' THEN CAST(json_extract(v, '$.incidentId') AS VARCHAR) END AS "incidentId",
           CASE WHEN json_type(v, '$.type') = 'VARCHAR' THEN v ->> '$.type' WHEN json_type(v, '$.type') <> 'NULL' THEN CAST(json_extract(v, '$.type') AS VARCHAR) END AS "type",
           CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' WHEN json_type(v, '$.location') <> 'NULL' THEN CAST(json_extract(v, '$.location') AS VARCHAR) END AS "location",
           CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN try_strptime(v ->> '$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) END AS "timestamp",
           CASE WHEN json_type(v, '$.description') = 'VARCHAR' THEN v ->> '$.description' WHEN json_type(v, '$.description') <> 'NULL' THEN CAST(json_extract(v, '$.description') AS VARCHAR) END AS "description",
           CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN v ->> '$.status' WHEN json_type(v, '$.status') <> 'NULL' THEN CAST(json_extract(v, '$.status') AS VARCHAR) END AS "status"
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM raw_msg)
)
SELECT "id", "deviceId", "incidentId", "type", "location", "timestamp", "description", "status" FROM raw
