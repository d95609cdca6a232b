-- Change events with the after-image fields lifted and the before image dropped.
SELECT lsn, op, device_key, timezone('UTC', changed_at) AS changed_at,
       "after".device_id AS device_id, "after".vehicle_type AS vehicle_type, "after".make AS make,
       "after".model AS model, "after".model_year AS model_year, "after".fuel_type AS fuel_type,
       "after".owner_id AS owner_id
FROM device_changes
