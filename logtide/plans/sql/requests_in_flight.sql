-- uses: raw_messages
WITH reports AS (
    SELECT topic, partition, "offset", duration_us, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY reported_at DESC, duration_us DESC) AS place
    FROM request_timings WHERE duration_us >= 0
),
spans AS (
    SELECT service, timestamp AS begins, timestamp + duration_us * 1000 AS ends, timestamp // 60000000000 AS minute
    FROM accepted JOIN reports USING (topic, partition, "offset") WHERE place = 1
),
minutes AS (SELECT service, minute, count(*) AS started FROM spans GROUP BY ALL),
-- The number in progress is greatest at a start, or where the minute begins.
instants AS (SELECT DISTINCT service, minute, begins AS at FROM spans UNION SELECT service, minute, minute * 60000000000 FROM minutes),
levels AS (
    SELECT i.service, i.minute, i.at, count(s.begins) AS level
    FROM instants i LEFT JOIN spans s ON s.service = i.service AND s.begins <= i.at AND s.ends > i.at GROUP BY ALL
)
SELECT service, make_timestamp(minute * 60000000) AS minute, any_value(started) AS started, max(level) AS peak
FROM levels JOIN minutes USING (service, minute) GROUP BY service, minute
