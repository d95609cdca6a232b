-- One delivery per (topic, non-null key): the least (partition, offset); null keys all kept.
SELECT topic, "partition", "offset", "key", value, timezone('UTC', "timestamp") AS "timestamp"
FROM feed_messages
QUALIFY "key" IS NULL
     OR row_number() OVER (PARTITION BY topic, "key" ORDER BY "partition", "offset") = 1
