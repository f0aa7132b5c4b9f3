-- uses: raw_messages
WITH s AS (
    SELECT service, make_timestamp(epoch_us(event_time) // 1000000 * 1000000) AS second, count(*) AS n
    FROM accepted GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY n DESC, second ASC) AS rk,
           sum(n) OVER (PARTITION BY service) AS total,
           min(second) OVER (PARTITION BY service) AS lo, max(second) OVER (PARTITION BY service) AS hi
    FROM s
)
SELECT service, second, n AS requests, total / ((epoch_us(hi) - epoch_us(lo)) / 1000000 + 1) AS mean_per_second
FROM r WHERE rk = 1
