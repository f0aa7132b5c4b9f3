-- uses: raw_messages
WITH probes AS (SELECT DISTINCT path AS probe_path FROM route_catalog WHERE kind = 'probe'),
f AS (SELECT a.*, p.probe_path IS NOT NULL AS is_probe FROM accepted a LEFT JOIN probes p ON a.path = p.probe_path)
SELECT ip, count(*) FILTER (WHERE is_probe) AS probe_requests, count(*) AS requests,
       CAST(count(DISTINCT CASE WHEN is_probe THEN path END) AS INTEGER) AS probe_paths,
       count(*) FILTER (WHERE status = '404') AS not_found, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM f GROUP BY ip HAVING count(*) FILTER (WHERE is_probe) > 0
