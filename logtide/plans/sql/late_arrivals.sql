-- uses: raw_messages
SELECT topic, partition, "offset", event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1000000 AS delay_seconds
FROM accepted WHERE epoch_us(broker_time) - epoch_us(event_time) > 600000000
