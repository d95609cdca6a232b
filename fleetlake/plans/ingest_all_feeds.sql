-- Rows landed per feed: every message of the feed's topic, all five feeds listed.
SELECT f.feed, CAST(count(m.topic) AS BIGINT) AS "rows"
FROM (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) f(feed)
LEFT JOIN feed_messages m ON m.topic = f.feed
GROUP BY f.feed
