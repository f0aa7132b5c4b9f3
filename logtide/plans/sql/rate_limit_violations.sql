-- uses: raw_messages
SELECT ip, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS minute, count(*) AS requests,
       CAST(count(DISTINCT service) AS INTEGER) AS services, count(*) FILTER (WHERE is_error) AS errors
FROM accepted GROUP BY ALL HAVING count(*) > 60
