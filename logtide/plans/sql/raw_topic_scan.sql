-- Every message of the services' raw topics with the broker timestamp renamed.
SELECT topic, partition, "offset", "timestamp" AS broker_time, key, value FROM raw_messages WHERE topic IN ('user', 'post', 'mail')
