-- uses: raw_messages
SELECT service, upper(method) AS method, count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes
FROM accepted GROUP BY ALL
