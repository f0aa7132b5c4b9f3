-- uses: raw_messages
WITH req AS (
    SELECT *, TRY_CAST(status AS HUGEINT) >= 500 AS error, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket FROM accepted
),
bad AS (SELECT service, bucket FROM req GROUP BY ALL HAVING count(*) FILTER (error) >= 5 AND count(*) FILTER (error) * 5 >= count(*)),
marked AS (SELECT *, coalesce(bucket - lag(bucket) OVER w > INTERVAL 15 MINUTE, true) AS begins FROM bad WINDOW w AS (PARTITION BY service ORDER BY bucket)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY service ORDER BY bucket) AS incident FROM marked),
spans AS (SELECT service, min(bucket) AS started, max(bucket) + INTERVAL 5 MINUTE AS ended FROM numbered GROUP BY service, incident),
during AS (SELECT s.started, s.ended, r.* FROM spans s JOIN req r ON r.service = s.service AND r.event_time >= s.started AND r.event_time < s.ended),
paths AS (SELECT service, started, path, count(*) FILTER (error) AS errors FROM during GROUP BY ALL),
worst AS (SELECT *, row_number() OVER (PARTITION BY service, started ORDER BY errors DESC, path) AS place FROM paths)
SELECT service, started, ended, count(*) AS requests, count(*) FILTER (error) AS server_errors, count(DISTINCT ip) FILTER (error) AS clients, any_value(w.path) AS worst_path
FROM during JOIN (SELECT service, started, path FROM worst WHERE place = 1) w USING (service, started)
GROUP BY service, started, ended
