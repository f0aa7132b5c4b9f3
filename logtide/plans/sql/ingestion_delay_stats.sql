-- uses: raw_messages
WITH d AS (
    SELECT service, make_timestamp(epoch_us(broker_time) // 3600000000 * 3600000000) AS hour,
           (epoch_us(broker_time) - epoch_us(event_time)) / 1000000 AS delay
    FROM accepted
)
SELECT service, hour, count(*) AS requests, min(delay) AS min_delay, max(delay) AS max_delay,
       avg(delay) AS mean_delay, count(*) FILTER (WHERE delay > 600) AS late
FROM d GROUP BY ALL
