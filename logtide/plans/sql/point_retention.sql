-- Stored points within one week of 2026-03-03T00:00:00Z by ingestion time.
SELECT * FROM stored_points WHERE time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 7 DAY
