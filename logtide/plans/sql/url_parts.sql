-- uses: raw_messages
WITH u AS (
    SELECT topic, partition, "offset",
           regexp_extract(url, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*)(/.*)$', ['scheme', 'authority', 'rest']) AS p
    FROM accepted
)
SELECT topic, partition, "offset", lower(p.scheme) AS scheme,
       lower(regexp_replace(p.authority, ':[0-9]+$', '')) AS host,
       TRY_CAST(NULLIF(regexp_extract(p.authority, ':([0-9]+)$', 1), '') AS INTEGER) AS port,
       split_part(p.rest, '?', 1) AS path,
       CASE WHEN strpos(p.rest, '?') > 0 THEN substr(p.rest, strpos(p.rest, '?') + 1) END AS query
FROM u
