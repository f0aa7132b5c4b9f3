-- uses: raw_messages
WITH c AS (
    SELECT service, epoch_us(event_time) // 300000000 AS b, count(*) AS requests,
           count(*) FILTER (WHERE is_server_error) AS server_errors
    FROM accepted GROUP BY ALL
),
grid AS (
    SELECT service, unnest(range(min(b), max(b) + 1)) AS b FROM c GROUP BY service
),
f AS (
    SELECT g.service, g.b, coalesce(c.requests, 0) AS requests, coalesce(c.server_errors, 0) AS server_errors
    FROM grid g LEFT JOIN c USING (service, b)
),
w AS (
    SELECT *, count(*) OVER p AS k, avg(server_errors) OVER p AS baseline_mean, stddev_pop(server_errors) OVER p AS baseline_sd
    FROM f WINDOW p AS (PARTITION BY service ORDER BY b ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT service, make_timestamp(b * 300000000) AS bucket_start, requests, server_errors, baseline_mean, baseline_sd,
       (server_errors - baseline_mean) / baseline_sd AS z
FROM w WHERE k = 12 AND baseline_sd > 0 AND (server_errors - baseline_mean) / baseline_sd > 3 AND server_errors >= 5
