-- End offset, current position, pending messages and lag per group partition.
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
pos AS (
    SELECT group_id, topic, partition, committed_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM c) WHERE rn = 1
),
m AS (
    SELECT DISTINCT 'log-transcoder-' || topic AS group_id, topic, partition, "offset" FROM raw_messages
    UNION
    SELECT DISTINCT 'point-loader' AS group_id, topic, partition, "offset" FROM avro_messages
)
SELECT m.group_id, m.topic, m.partition,
       max(m."offset") + 1 AS end_offset,
       any_value(p.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE p.committed_offset IS NULL OR m."offset" >= p.committed_offset) AS pending,
       max(m."offset") + 1 - any_value(p.committed_offset) AS lag
FROM m LEFT JOIN pos p USING (group_id, topic, partition)
GROUP BY m.group_id, m.topic, m.partition
