-- Shared steps for statements over raw messages: one row per message key,
-- payload text with ill-formed UTF-8 replaced (maximal subparts, done on the
-- hex of the payload: well-formed sequences are kept, every other maximal
-- subpart becomes EF BF BD), the line grammar, strict typing and the first
-- failing check.
msgs AS (
    SELECT topic, partition, "offset", any_value("timestamp") AS broker_time, any_value(value) AS value
    FROM raw_messages GROUP BY topic, partition, "offset"
),
texts AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(value), '([0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|(E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F])|[0-9A-F]{2}'),
        lambda t: CASE WHEN regexp_full_match(t, '([0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN t ELSE 'EFBFBD' END), ''))) END AS log
    FROM msgs
),
fields AS (
    SELECT *, coalesce(regexp_matches(log, '\A((?:[0-9]{1,3}\.){3}[0-9]{1,3})[ \t\n\r\f]+-[ \t\n\r\f]+-[ \t\n\r\f]+\[([^\]]+)\][ \t\n\r\f]+"([A-Za-z0-9_]+)[ \t\n\r\f]+(https?://[^/]+/[^ ]*?)[ \t\n\r\f]+HTTP/([0-9]\.[0-9])"[ \t\n\r\f]+([0-9]+)[ \t\n\r\f]+([0-9]+)\n?\z'), false) AS matched,
        regexp_extract(log, '\A((?:[0-9]{1,3}\.){3}[0-9]{1,3})[ \t\n\r\f]+-[ \t\n\r\f]+-[ \t\n\r\f]+\[([^\]]+)\][ \t\n\r\f]+"([A-Za-z0-9_]+)[ \t\n\r\f]+(https?://[^/]+/[^ ]*?)[ \t\n\r\f]+HTTP/([0-9]\.[0-9])"[ \t\n\r\f]+([0-9]+)[ \t\n\r\f]+([0-9]+)\n?\z', ['ip', 'ts', 'method', 'url', 'http_version', 'status', 'byte']) AS f
    FROM texts
),
parsed AS (
    SELECT topic, partition, "offset", broker_time, value, log, matched,
        CASE WHEN matched THEN f.ip END AS ip, CASE WHEN matched THEN f.ts END AS ts,
        CASE WHEN matched THEN f.method END AS method, CASE WHEN matched THEN f.url END AS url,
        CASE WHEN matched THEN f.http_version END AS http_version, CASE WHEN matched THEN f.status END AS status,
        CASE WHEN matched THEN f.byte END AS byte
    FROM fields
),
stamped AS (
    SELECT *, coalesce(regexp_matches(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-]([0-9]{2}):([0-9]{2}))\z'), false) AS ts_shaped,
        regexp_extract(ts, '\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-]([0-9]{2}):([0-9]{2}))\z', ['base', 'frac', 'zone', 'oh', 'om']) AS tp
    FROM parsed
),
timed AS (
    SELECT *,
        CASE WHEN ts_shaped
             AND regexp_full_match(tp.base, '.{11}([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND (tp.zone = 'Z' OR (TRY_CAST(tp.om AS INTEGER) < 60
                  AND TRY_CAST(tp.oh AS INTEGER) * 60 + TRY_CAST(tp.om AS INTEGER) <= 1080))
        THEN epoch_us(try_strptime(tp.base, '%Y-%m-%dT%H:%M:%S')) // 1000000
             - CASE WHEN tp.zone = 'Z' THEN 0
                    ELSE (CASE WHEN starts_with(tp.zone, '-') THEN -1 ELSE 1 END)
                         * (TRY_CAST(tp.oh AS INTEGER) * 3600 + TRY_CAST(tp.om AS INTEGER) * 60) END
        END AS secs,
        CASE WHEN tp.frac = '' OR tp.frac IS NULL THEN 0 ELSE TRY_CAST(rpad(tp.frac, 9, '0') AS BIGINT) END AS frac_ns
    FROM stamped
),
typed AS (
    SELECT *,
        CASE WHEN CAST(secs AS HUGEINT) * 1000000000 + frac_ns
                  BETWEEN -9223372036854775808 AND 9223372036854775807
             THEN CAST(CAST(secs AS HUGEINT) * 1000000000 + frac_ns AS BIGINT) END AS event_ns,
        CASE WHEN regexp_full_match(byte, '[+-]?[0-9]+') THEN TRY_CAST(byte AS BIGINT) END AS byte_value
    FROM timed
),
classified AS (
    SELECT *,
        make_timestamp((event_ns - (((event_ns % 1000) + 1000) % 1000)) // 1000) AS event_time,
        ltrim(status, '0') AS status_digits,
        CASE WHEN value IS NULL THEN 'null_payload'
             WHEN NOT matched THEN 'no_match'
             WHEN event_ns IS NULL THEN 'bad_timestamp'
             WHEN byte_value IS NULL THEN 'bad_byte' END AS reject_reason
    FROM typed
),
accepted AS (
    SELECT topic, partition, "offset", broker_time, topic AS service, ip, event_ns AS timestamp, event_time,
        method, url, http_version, status, byte_value AS byte,
        (length(status_digits) > 3 OR (length(status_digits) = 3 AND status_digits >= '400')) AS is_error,
        (length(status_digits) > 3 OR (length(status_digits) = 3 AND status_digits >= '500')) AS is_server_error,
        (length(status_digits) = 3 AND status_digits >= '400' AND status_digits < '500') AS is_client_error,
        split_part(regexp_extract(url, '(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?(/.*)$', 1), '?', 1) AS path
    FROM classified WHERE reject_reason IS NULL
)
