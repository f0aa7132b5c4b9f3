-- Shared steps that match accepted requests to the route catalog: a route of
-- the request's own service whose path equals the request path segment by
-- segment ('{id}' takes one segment of ASCII digits) and whose query, if
-- any, is present ('name=' any value, 'name=value' that exact pair). When
-- several match, a route with a query wins, then the smallest route_id.
req AS (
    SELECT a.*, string_split(path, '/') AS segs,
           CASE WHEN strpos(rest, '?') > 0 THEN substr(rest, strpos(rest, '?') + 1) END AS query
    FROM (SELECT *, regexp_extract(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?(/.*)$', 1) AS rest FROM accepted) a
),
routes AS (
    SELECT route_id, service AS r_service, string_split(path, '/') AS r_segs, query AS r_query FROM route_catalog
),
candidates AS (
    SELECT q.topic, q.partition, q."offset", r.route_id, r.r_query IS NULL AS no_query
    FROM req q JOIN routes r ON q.service = r.r_service AND len(q.segs) = len(r.r_segs)
    WHERE list_bool_and(list_transform(range(1, len(q.segs) + 1), lambda i:
              CASE WHEN r.r_segs[i] = '{id}' THEN regexp_full_match(q.segs[i], '[0-9]+') ELSE q.segs[i] = r.r_segs[i] END))
      AND (r.r_query IS NULL OR CASE
              WHEN ends_with(r.r_query, '=') THEN list_bool_or(list_transform(string_split(coalesce(q.query, ''), '&'),
                   lambda p: p = split_part(r.r_query, '=', 1) OR starts_with(p, split_part(r.r_query, '=', 1) || '=')))
              ELSE list_contains(string_split(coalesce(q.query, ''), '&'), r.r_query) END)
),
best AS (
    SELECT topic, partition, "offset", route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY no_query, route_id) AS rn
        FROM candidates) WHERE rn = 1
),
assigned AS (
    SELECT q.*, b.route_id FROM req q LEFT JOIN best b USING (topic, partition, "offset")
)
