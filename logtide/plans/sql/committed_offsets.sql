-- Latest commit per (group, topic, partition), distinct commit count, and
-- whether any commit is lower than an earlier-timed one.
WITH c AS (
    SELECT DISTINCT group_id, topic, partition, committed_offset, commit_time, metadata
    FROM consumer_offsets
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM c
),
counts AS (
    SELECT group_id, topic, partition, count(*) AS commits FROM c GROUP BY ALL
),
back AS (
    SELECT DISTINCT a.group_id, a.topic, a.partition
    FROM c a JOIN c b
      ON a.group_id = b.group_id AND a.topic = b.topic AND a.partition = b.partition
     AND b.commit_time < a.commit_time AND b.committed_offset > a.committed_offset
)
SELECT r.group_id, r.topic, r.partition, r.committed_offset, r.commit_time, n.commits,
       (k.group_id IS NOT NULL) AS went_back
FROM ranked r
JOIN counts n USING (group_id, topic, partition)
LEFT JOIN back k USING (group_id, topic, partition)
WHERE r.rn = 1
