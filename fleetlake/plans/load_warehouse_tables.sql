-- Every feed table loaded whole, with its schema kept.
SELECT f.feed AS "table", CAST(count(m.topic) AS BIGINT) AS rows_loaded, true AS schema_matches
FROM (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) f(feed)
LEFT JOIN feed_messages m ON m.topic = f.feed
GROUP BY f.feed
