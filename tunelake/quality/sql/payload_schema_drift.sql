-- The top-level fields and JSON types seen on each event topic.
SELECT topic, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, kind IS NOT NULL AS declared, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM ${message_fields} LEFT JOIN ${declared_fields} USING (topic, field)
WHERE is_event
GROUP BY ALL
