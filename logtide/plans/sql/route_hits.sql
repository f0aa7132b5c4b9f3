-- uses: raw_messages, routes
SELECT c.route_id, coalesce(x.requests, 0) AS requests, coalesce(x.clients, 0) AS clients
FROM (SELECT DISTINCT route_id FROM route_catalog) c
LEFT JOIN (SELECT route_id, count(*) AS requests, count(DISTINCT ip) AS clients FROM assigned GROUP BY route_id) x
  USING (route_id)
UNION ALL
SELECT NULL AS route_id, count(*) AS requests, count(DISTINCT ip) AS clients
FROM assigned WHERE route_id IS NULL HAVING count(*) > 0
