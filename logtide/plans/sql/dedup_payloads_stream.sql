-- One row per message key with its broker time and payload.
SELECT topic, partition, "offset", any_value("timestamp") AS broker_time, any_value(value) AS value
FROM raw_messages GROUP BY topic, partition, "offset"
