-- uses: raw_messages
WITH seen AS (
    SELECT ip, make_timestamp(timestamp // 1000)::DATE AS date FROM accepted
    UNION SELECT ip, make_timestamp(timestamp // 1000)::DATE FROM stored_points
),
firsts AS (SELECT ip, min(date) AS cohort FROM seen GROUP BY ip),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT cohort, (date - cohort)::INT AS day, count(*) AS clients, count(*) / any_value(size) AS share
FROM seen JOIN firsts USING (ip) JOIN sizes USING (cohort) GROUP BY cohort, day
