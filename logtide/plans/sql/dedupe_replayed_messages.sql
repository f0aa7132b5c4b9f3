-- One row per message key with its number of copies.
SELECT topic, partition, "offset", any_value("timestamp") AS broker_time, any_value(key) AS key,
       any_value(value) AS value, count(*) AS copies
FROM raw_messages
GROUP BY topic, partition, "offset"
