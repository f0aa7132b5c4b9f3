-- uses: raw_messages
WITH seen AS (
    SELECT ip, make_timestamp((timestamp - (((timestamp % 1000) + 1000) % 1000)) // 1000) AS t, 1 AS s, 0 AS n
    FROM stored_points
    UNION ALL
    SELECT ip, event_time, 0, 1 FROM accepted
)
SELECT ip, min(t) AS first_seen, max(t) AS last_seen, CAST(sum(s) AS BIGINT) AS stored_requests,
       CAST(sum(n) AS BIGINT) AS new_requests, sum(s) = 0 AS is_new
FROM seen GROUP BY ip
