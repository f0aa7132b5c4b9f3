-- Every encoded message with the broker timestamp renamed.
SELECT topic, partition, "offset", "timestamp" AS broker_time, key, value FROM avro_messages
