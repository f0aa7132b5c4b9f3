-- Raw messages within one day of 2026-03-09T00:00:00Z by broker time.
SELECT topic, partition, "offset", "timestamp" AS broker_time, value
FROM raw_messages WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 1 DAY
