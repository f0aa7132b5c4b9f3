-- uses: raw_messages
WITH o AS (
    SELECT ip, service, path, event_time, topic, partition, "offset",
           lag(event_time) OVER (PARTITION BY ip ORDER BY event_time, topic, partition, "offset") AS prev
    FROM accepted
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY event_time, topic, partition, "offset" ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       CAST(count(DISTINCT service) AS INTEGER) AS services, count(DISTINCT path) AS paths
FROM s GROUP BY ip, sid
