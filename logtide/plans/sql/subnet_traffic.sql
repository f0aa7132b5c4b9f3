-- uses: raw_messages
SELECT regexp_extract(ip, '^([^.]*\.[^.]*\.[^.]*)\.', 1) || '.0/24' AS subnet, count(*) AS requests,
       count(DISTINCT ip) AS clients, CAST(sum(byte) AS BIGINT) AS bytes, count(*) FILTER (WHERE is_error) AS errors
FROM accepted GROUP BY ALL
