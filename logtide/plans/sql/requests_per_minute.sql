-- uses: raw_messages
SELECT service, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS minute,
       count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes
FROM accepted GROUP BY ALL
