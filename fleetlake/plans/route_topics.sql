-- Destination topic: snake case to upper camel case, with the prefix city.
SELECT topic, "partition", "offset",
       'city.' || array_to_string(list_transform(string_split(topic, '_'),
                 lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS destination
FROM feed_messages
