-- uses: raw_messages
WITH q AS (
    SELECT service, topic, partition, "offset",
           regexp_extract(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?(/.*)$', 1) AS rest
    FROM accepted
),
p AS (
    SELECT service, topic, partition, "offset", unnest(string_split(substr(rest, strpos(rest, '?') + 1), '&')) AS param
    FROM q WHERE strpos(rest, '?') > 0
)
SELECT service, split_part(param, '=', 1) AS name,
       count(DISTINCT (topic, partition, "offset")) AS requests,
       count(DISTINCT CASE WHEN strpos(param, '=') > 0 THEN substr(param, strpos(param, '=') + 1) ELSE '' END) AS distinct_values
FROM p WHERE param <> '' GROUP BY ALL
