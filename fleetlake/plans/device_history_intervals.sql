-- Validity history: version 0 from the snapshot, one more per insert or update.
WITH events AS (
    SELECT device_key, NULL::BIGINT AS lsn, 's' AS op, updated_at AS valid_from, device_id, vehicle_type,
           make, model, model_year, fuel_type, owner_id
    FROM devices
    UNION ALL
    SELECT DISTINCT device_key, lsn, op, changed_at, "after".device_id, "after".vehicle_type, "after".make,
           "after".model, "after".model_year, "after".fuel_type, "after".owner_id
    FROM device_changes
), ordered AS (
    SELECT *,
           lead(valid_from) OVER w AS valid_to,
           CAST(sum(CASE WHEN op IN ('c', 'u') THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
    FROM events
    WINDOW w AS (PARTITION BY device_key ORDER BY lsn ASC NULLS FIRST)
)
SELECT device_key, version, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to,
       device_id, vehicle_type, make, model, model_year, fuel_type, owner_id
FROM ordered
WHERE op <> 'd'
