-- uses: raw_messages
SELECT topic, partition, "offset", service, ip, "timestamp", event_time, method, url, http_version, status, byte
FROM accepted
