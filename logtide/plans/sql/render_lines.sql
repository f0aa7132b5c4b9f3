-- Stored points rendered as access-log lines.
SELECT topic, partition, "offset", time,
       ip || ' - - [' || strftime(make_timestamp(timestamp // 1000) + INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S')
          || '+09:00] "' || method || ' ' || url || ' HTTP/1.1" ' || status || ' ' || CAST(byte AS VARCHAR) || chr(10) AS line
FROM stored_points
