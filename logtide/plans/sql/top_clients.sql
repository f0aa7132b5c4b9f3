-- uses: raw_messages
WITH c AS (
    SELECT ip, count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes,
           CAST(count(DISTINCT service) AS INTEGER) AS services, count(*) FILTER (WHERE is_error) AS errors
    FROM accepted GROUP BY ip
),
r AS (SELECT *, row_number() OVER (ORDER BY requests DESC, ip ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, ip, requests, bytes, services, errors,
       requests / (SELECT count(*) FROM accepted) AS share
FROM r WHERE rank <= 20
