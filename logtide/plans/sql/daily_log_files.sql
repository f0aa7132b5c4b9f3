-- uses: raw_messages
WITH lines AS (
    SELECT topic || '_access_log_' || strftime(event_time + INTERVAL 9 HOUR, '%Y%m%d') || '.log' AS file, event_ns, partition, "offset",
        ip || ' - - [' || ts || '] "' || method || ' ' || url || ' HTTP/' || http_version || '" ' || status || ' ' || byte AS line
    FROM classified WHERE reject_reason IS NULL
)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY event_ns, partition, "offset") AS line_no, line FROM lines
