-- uses: raw_messages
WITH per_ip AS (
    SELECT ip, min(event_time) AS first, count(*) AS n FROM accepted
    WHERE ip NOT IN (SELECT DISTINCT ip FROM stored_points WHERE ip IS NOT NULL) GROUP BY ip
)
SELECT CAST(first AS DATE) AS first_day, count(*) AS new_clients, CAST(sum(n) AS BIGINT) AS new_client_requests
FROM per_ip GROUP BY ALL
