-- uses: raw_messages
SELECT service, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, count(*) AS requests,
       CAST(sum(byte) AS BIGINT) AS bytes, count(*) FILTER (WHERE is_error) AS errors, max(broker_time) AS last_arrival
FROM accepted GROUP BY ALL
