WITH keyed AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY time DESC, batch_id DESC NULLS LAST) AS place
  FROM stored_points WHERE topic IS NOT NULL AND partition IS NOT NULL AND "offset" IS NOT NULL
), counted AS (
  SELECT service, url, time, byte, status FROM keyed WHERE place = 1
  UNION ALL
  SELECT service, url, time, byte, status FROM stored_points WHERE topic IS NULL OR partition IS NULL OR "offset" IS NULL
)
SELECT coalesce(service, CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^./]*)', 1) END) AS service,
       date_trunc('hour', time) AS hour, count(*) AS requests, sum(byte)::DECIMAL(38, 0) AS bytes,
       count(*) FILTER (regexp_full_match(status, '[0-9]+') AND TRY_CAST(status AS HUGEINT) >= 400) AS errors
FROM counted WHERE time < TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY ALL
