-- Registry rows changed after the saved mark, up to the greatest updated_at present.
SELECT device_key, device_id, vehicle_type, make, model, model_year, fuel_type, owner_id,
       timezone('UTC', registered_at) AS registered_at, timezone('UTC', updated_at) AS updated_at
FROM devices
WHERE updated_at > TIMESTAMPTZ '2025-10-01 00:00:00+00'
  AND updated_at <= (SELECT max(updated_at) FROM devices)
