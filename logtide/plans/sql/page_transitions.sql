-- uses: raw_messages
WITH o AS (
    SELECT service, path, event_time,
           lag(event_time) OVER w AS prev_time, lag(service) OVER w AS prev_service, lag(path) OVER w AS prev_path
    FROM accepted
    WINDOW w AS (PARTITION BY ip ORDER BY event_time, topic, partition, "offset")
)
SELECT prev_service AS from_service, prev_path AS from_path, service AS to_service, path AS to_path,
       count(*) AS transitions
FROM o WHERE prev_time IS NOT NULL AND epoch_us(event_time) - epoch_us(prev_time) < 1800000000
GROUP BY ALL
