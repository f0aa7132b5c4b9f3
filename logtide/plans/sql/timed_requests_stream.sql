-- uses: raw_messages
SELECT a.topic, a.partition, a."offset", a.service, a.event_time, a.url, a.status, arg_max(t.duration_us, (t.reported_at, t.duration_us)) AS duration_us
FROM accepted a LEFT JOIN request_timings t
  ON t.topic = a.topic AND t.partition = a.partition AND t."offset" = a."offset" AND t.duration_us >= 0
 AND t.reported_at BETWEEN a.broker_time AND a.broker_time + INTERVAL 10 MINUTE
GROUP BY ALL
