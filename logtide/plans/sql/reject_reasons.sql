-- uses: raw_messages
SELECT topic, partition, "offset", reject_reason FROM classified
