-- Message counts and value sizes per topic.
SELECT topic,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS value_bytes,
       CAST(max(octet_length(value)) AS BIGINT) AS max_value_bytes,
       count(*) FILTER (WHERE octet_length(value) > 1000000) AS over_1mb
FROM feed_messages
GROUP BY topic
