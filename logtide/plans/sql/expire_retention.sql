-- Kept and dropped rows under retention as of 2026-03-09T00:00:00Z.
SELECT 'stored_points' AS target,
       count(*) FILTER (WHERE time >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 7 DAY) AS kept,
       count(*) FILTER (WHERE NOT (time >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 7 DAY) OR time IS NULL) AS dropped
FROM stored_points
UNION ALL
SELECT 'raw_messages',
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 1 DAY),
       count(*) FILTER (WHERE NOT ("timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 1 DAY) OR "timestamp" IS NULL)
FROM raw_messages
UNION ALL
SELECT 'avro_messages',
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 1 DAY),
       count(*) FILTER (WHERE NOT ("timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 1 DAY) OR "timestamp" IS NULL)
FROM avro_messages
