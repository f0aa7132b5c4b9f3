-- The last-written stored point per message key.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY topic, partition, "offset" ORDER BY time DESC, batch_id DESC NULLS LAST) AS rn
    FROM stored_points
    WHERE topic IS NOT NULL AND partition IS NOT NULL AND "offset" IS NOT NULL
) WHERE rn = 1
