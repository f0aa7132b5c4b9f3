-- uses: raw_messages
SELECT topic, partition, "offset", log FROM texts
