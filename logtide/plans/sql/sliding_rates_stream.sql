-- uses: raw_messages
WITH w AS (
    SELECT service, (epoch_us(event_time) // 60000000 - unnest(range(0, 5))) * 60000000 AS start_us FROM accepted
)
SELECT service, make_timestamp(start_us) AS window_start, count(*) AS requests, count(*) / 300.0 AS rate_per_second
FROM w GROUP BY ALL
