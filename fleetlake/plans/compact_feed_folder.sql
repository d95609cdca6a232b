-- The vehicle lake rows, unchanged by compaction.
WITH raw_msg AS (
    SELECT try(decode(value)) AS t FROM feed_messages WHERE topic = 'vehicle_data'
), raw AS (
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
    FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v FROM raw_msg)
)
SELECT "id", "deviceId", "timestamp", "location", "speed", "direction", "make", "model", "year", "fuelType" FROM raw
