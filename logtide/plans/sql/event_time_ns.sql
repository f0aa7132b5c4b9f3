-- uses: raw_messages
SELECT topic, partition, "offset", ts AS ts_text, event_ns FROM typed WHERE matched
