-- The point batches written (rows with a batch_id), each row once.
SELECT measurement, time, ip, timestamp, method, url, http_version, status, byte, service, event_time,
       topic, partition, "offset", date, batch_id
FROM stored_points WHERE batch_id IS NOT NULL
