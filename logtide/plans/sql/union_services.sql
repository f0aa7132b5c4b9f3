-- uses: raw_messages
SELECT topic, partition, "offset", service, ip, "timestamp", method, url, http_version, status, byte FROM accepted
