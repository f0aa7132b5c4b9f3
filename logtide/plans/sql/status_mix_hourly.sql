-- uses: raw_messages
WITH c AS (
    SELECT service, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, status, count(*) AS requests
    FROM accepted GROUP BY ALL
)
SELECT service, hour, status, requests, requests / sum(requests) OVER (PARTITION BY service, hour) AS share FROM c
