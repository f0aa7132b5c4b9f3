-- uses: raw_messages
SELECT topic, partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null_payload' ELSE 'no_match' END AS reject_reason
FROM parsed WHERE value IS NULL OR NOT matched
