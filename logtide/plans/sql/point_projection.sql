-- uses: raw_messages
SELECT topic, partition, "offset", 'access-log-data' AS measurement, TIMESTAMPTZ '2026-03-09 00:00:00+00' AS time,
       ip, "timestamp", method, url, http_version, status, byte, service, event_time, DATE '2026-03-09' AS date
FROM accepted
