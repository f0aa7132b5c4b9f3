-- uses: raw_messages
SELECT topic, partition, "offset", ip, ts AS "timestamp", method, url, http_version, status, byte FROM parsed
