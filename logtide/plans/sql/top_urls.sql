-- uses: raw_messages
WITH c AS (
    SELECT service, path, count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes FROM accepted GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY requests DESC, path ASC) AS rank FROM c)
SELECT service, CAST(rank AS INTEGER) AS rank, path, requests, bytes FROM r WHERE rank <= 10
