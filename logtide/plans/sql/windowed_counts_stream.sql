-- uses: raw_messages
SELECT service, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start, count(*) AS requests,
       CAST(sum(byte) AS BIGINT) AS bytes, count(*) FILTER (WHERE is_error) AS errors
FROM accepted GROUP BY ALL
