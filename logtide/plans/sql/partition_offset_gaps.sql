-- Maximal runs of missing offsets inside each partition's present range.
WITH o AS (
    SELECT DISTINCT topic, partition, "offset" FROM (
        SELECT topic, partition, "offset" FROM raw_messages
        UNION ALL
        SELECT topic, partition, "offset" FROM avro_messages)
),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
