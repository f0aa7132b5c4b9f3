-- Payloads carried by two or more distinct messages of one topic.
WITH d AS (
    SELECT topic, partition, "offset", any_value("timestamp") AS t, any_value(value) AS value
    FROM raw_messages WHERE value IS NOT NULL AND octet_length(value) > 0
    GROUP BY topic, partition, "offset"
)
SELECT topic, value, count(*) AS messages, CAST(count(DISTINCT partition) AS INTEGER) AS partitions,
       min("offset") AS first_offset, max("offset") AS last_offset, min(t) AS first_time, max(t) AS last_time
FROM d GROUP BY topic, value HAVING count(*) >= 2
