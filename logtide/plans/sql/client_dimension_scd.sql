-- uses: raw_messages
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY time DESC, batch_id DESC NULLS LAST) AS place FROM stored_points
),
requests AS (
    SELECT ip, url, "timestamp" AS ns FROM accepted
    UNION ALL SELECT ip, url, "timestamp" FROM latest WHERE place = 1 OR topic IS NULL OR partition IS NULL OR "offset" IS NULL
),
hosts AS (
    SELECT ip, date_trunc('week', make_timestamp(CAST(floor(ns / 1000000000.0) AS BIGINT) * 1000000))::DATE AS week,
           translate(regexp_extract(url, '://([^/]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, count(*) AS n
    FROM requests WHERE contains(url, '://') GROUP BY ALL
),
mains AS (SELECT ip, week, host FROM (SELECT *, row_number() OVER (PARTITION BY ip, week ORDER BY n DESC, host) AS place FROM hosts) WHERE place = 1),
begun AS (SELECT *, lag(host) OVER (PARTITION BY ip ORDER BY week) IS DISTINCT FROM host AS begins FROM mains)
SELECT ip, CAST(row_number() OVER w AS INTEGER) AS version, host AS main_host, week AS valid_from, lead(week) OVER w AS valid_to
FROM begun WHERE begins WINDOW w AS (PARTITION BY ip ORDER BY week)
