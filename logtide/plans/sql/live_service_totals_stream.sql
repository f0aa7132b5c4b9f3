-- uses: raw_messages
SELECT service, count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes, count(*) FILTER (WHERE is_error) AS errors
FROM accepted GROUP BY service
