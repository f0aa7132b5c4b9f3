-- uses: raw_messages
WITH m AS (
    SELECT service, event_time,
           max(epoch_us(event_time)) OVER (ORDER BY epoch_us(broker_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000000 AS mark
    FROM accepted
)
SELECT service, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour, count(*) AS late,
       max((mark - epoch_us(event_time)) / 1000000) AS max_lateness_seconds
FROM m WHERE epoch_us(event_time) < mark GROUP BY ALL
