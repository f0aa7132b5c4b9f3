-- uses: raw_messages
WITH w AS (
    SELECT service, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start, count(*) AS requests,
           count(*) FILTER (WHERE is_server_error) AS server_errors
    FROM accepted GROUP BY ALL
)
SELECT service, window_start, requests, server_errors, server_errors / requests AS error_share
FROM w WHERE server_errors >= 5 AND server_errors / requests >= 0.2
