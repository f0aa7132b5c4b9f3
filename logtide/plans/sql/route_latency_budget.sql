-- uses: raw_messages, routes
SELECT b.route_id, count(a.route_id) AS requests, count(t.us) AS timed, count(*) FILTER (t.us > b.max_duration_us) AS slow,
       count(*) FILTER (a.byte > b.max_bytes) AS oversized,
       count(*) FILTER (coalesce(t.us > b.max_duration_us, false) OR coalesce(a.byte > b.max_bytes, false)) AS violations,
       list_sort(list(t.us) FILTER (t.us IS NOT NULL))[((count(t.us) * 95 + 99) // 100)::INT] AS p95_us
FROM route_budgets b LEFT JOIN assigned a USING (route_id)
LEFT JOIN (SELECT topic, partition, "offset", arg_max(duration_us, (reported_at, duration_us)) AS us FROM request_timings WHERE duration_us >= 0 GROUP BY ALL) t
  ON t.topic = a.topic AND t.partition = a.partition AND t."offset" = a."offset"
GROUP BY b.route_id
