-- uses: raw_messages
SELECT service, CAST(make_timestamp(epoch_us(event_time) + 32400000000) AS DATE) AS day,
       count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients,
       count(*) FILTER (WHERE is_error) AS errors
FROM accepted GROUP BY ALL
