-- The registry after every change: per key the change with the greatest lsn decides.
WITH changes AS (
    SELECT DISTINCT lsn, op, device_key, "after" FROM device_changes
), latest AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY lsn DESC) = 1
)
SELECT d.device_key, d.device_id, d.vehicle_type, d.make, d.model, d.model_year, d.fuel_type, d.owner_id,
       timezone('UTC', d.registered_at) AS registered_at, timezone('UTC', d.updated_at) AS updated_at
FROM devices d
WHERE d.device_key NOT IN (SELECT device_key FROM latest)
UNION ALL
SELECT device_key, "after".device_id, "after".vehicle_type, "after".make, "after".model, "after".model_year,
       "after".fuel_type, "after".owner_id, timezone('UTC', "after".registered_at),
       timezone('UTC', "after".updated_at)
FROM latest
WHERE op <> 'd'
