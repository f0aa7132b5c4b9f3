-- uses: raw_messages
SELECT service, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE is_client_error) AS client_errors,
       count(*) FILTER (WHERE is_server_error) AS server_errors,
       (count(*) FILTER (WHERE is_client_error) + count(*) FILTER (WHERE is_server_error)) / count(*) AS error_rate
FROM accepted GROUP BY ALL
