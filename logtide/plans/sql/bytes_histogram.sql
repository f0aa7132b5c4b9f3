-- uses: raw_messages
SELECT service, CAST(floor(byte / 100) * 100 AS BIGINT) AS bin_start, count(*) AS requests
FROM accepted GROUP BY ALL
