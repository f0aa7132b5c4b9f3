-- uses: raw_messages
WITH c AS (
    SELECT service, CAST(event_time AS DATE) AS day, ip, count(*) AS n FROM accepted GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY service, day ORDER BY n DESC, ip ASC) AS rk,
           sum(n) OVER (PARTITION BY service, day) AS total
    FROM c
)
SELECT service, day, ip AS top_ip, n AS top_requests, CAST(total AS BIGINT) AS requests, n / total AS share
FROM r WHERE rk = 1
