-- The event messages that are empty, malformed, wrongly typed or without a time.
WITH wrong AS (
    SELECT topic, partition, "offset", string_agg(field, ',' ORDER BY field) AS bad_fields
    FROM ${message_fields} JOIN ${declared_fields} USING (topic, field)
    WHERE type <> 'NULL' AND CASE kind
        WHEN 'int' THEN as_int IS NULL WHEN 'long' THEN as_long IS NULL
        WHEN 'double' THEN as_double IS NULL WHEN 'boolean' THEN as_boolean IS NULL END
    GROUP BY ALL
)
SELECT topic, partition, "offset",
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN payload IS NULL THEN 'malformed'
            WHEN bad_fields IS NOT NULL THEN 'bad_field' WHEN (payload ->> 'ts') IS NULL THEN 'no_ts' END AS reason,
       bad_fields
FROM ${json_messages} LEFT JOIN wrong USING (topic, partition, "offset")
WHERE is_event AND reason IS NOT NULL
