-- uses: raw_messages, routes
SELECT service, path, count(*) AS requests, count(DISTINCT ip) AS clients,
       list_sort(list_distinct(list(status))) AS statuses
FROM assigned WHERE route_id IS NULL GROUP BY service, path
