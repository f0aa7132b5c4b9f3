WITH messages AS (
  SELECT DISTINCT topic, partition, "offset", timestamp,
         CASE WHEN topic LIKE '%\_avro' ESCAPE '\' THEN 'point-loader' ELSE 'log-transcoder-' || topic END AS group_id
  FROM (SELECT topic, partition, "offset", timestamp FROM raw_messages UNION ALL SELECT topic, partition, "offset", timestamp FROM avro_messages)
), positions AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM consumer_offsets GROUP BY ALL
), judged AS (
  SELECT m.*, m.timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AS kept, m."offset" >= coalesce(p.position, m."offset") AS unread
  FROM messages m LEFT JOIN positions p USING (group_id, topic, partition)
)
SELECT topic, partition, count(*) FILTER (kept) AS kept, count(*) FILTER (NOT kept) AS expired,
       min("offset") FILTER (kept) AS first_offset, count(*) FILTER (NOT kept AND unread) AS lost
FROM judged GROUP BY topic, partition
