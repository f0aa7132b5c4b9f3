-- uses: raw_messages
WITH a AS (
    SELECT service, upper(method) AS method,
           CASE WHEN regexp_full_match(status, '[0-9]{3}') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END AS status_class,
           byte
    FROM accepted
)
SELECT CAST(GROUPING(service, method, status_class) AS INTEGER) AS level, service, method, status_class,
       count(*) AS requests, CAST(sum(byte) AS BIGINT) AS bytes
FROM a GROUP BY CUBE (service, method, status_class)
