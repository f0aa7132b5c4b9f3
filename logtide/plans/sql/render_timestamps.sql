-- Stored event times as Seoul seconds with +09:00 and UTC microseconds with Z.
SELECT timestamp,
       strftime(make_timestamp(timestamp // 1000) + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S') || '+09:00' AS seoul,
       strftime(make_timestamp(timestamp // 1000), '%Y-%m-%dT%H:%M:%S.%f') || 'Z' AS utc_micro
FROM stored_points
