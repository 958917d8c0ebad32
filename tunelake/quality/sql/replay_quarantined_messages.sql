-- Each quarantined message, with its values if unquoting numbers and allowing wide user ids recovers it.
WITH texts AS (
    SELECT *, type = 'VARCHAR' AND kind IN ('int', 'long', 'double') AS is_quoted,
           type = 'NULL' OR is_quoted AND as_text = '' AS is_null,
           if(is_quoted AND regexp_full_match(as_text, '-?(0|[1-9]\d*)'),
              TRY_CAST(as_text AS BIGINT), as_long) AS whole,
           if(is_quoted AND regexp_full_match(as_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
              TRY_CAST(as_text AS DOUBLE), as_double) AS number
    FROM ${message_fields} JOIN ${declared_fields} USING (topic, field)
),
mended AS (
    SELECT topic, partition, "offset", 'bad_field' AS reason,
           max(whole) FILTER (field = 'ts') AS ts, max(whole) FILTER (field = 'userId') AS userId,
           TRY_CAST(max(whole) FILTER (field = 'itemInSession') AS INT) AS itemInSession,
           TRY_CAST(max(whole) FILTER (field = 'zip') AS INT) AS zip,
           max(number) FILTER (field = 'lon') AS lon, max(number) FILTER (field = 'lat') AS lat
    FROM texts
    GROUP BY topic, partition, "offset"
    HAVING ts IS NOT NULL AND bool_and(is_null OR CASE if(field = 'userId', 'long', kind)
        WHEN 'int' THEN TRY_CAST(whole AS INT) IS NOT NULL WHEN 'long' THEN whole IS NOT NULL
        WHEN 'double' THEN number IS NOT NULL WHEN 'boolean' THEN as_boolean IS NOT NULL ELSE true END)
)
SELECT topic, partition, "offset", reason, ts IS NOT NULL AS recovered, ts, userId, itemInSession, zip, lon, lat
FROM ${quarantine_bad_messages} LEFT JOIN mended USING (topic, partition, "offset", reason)
