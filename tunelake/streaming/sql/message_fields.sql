-- Every top-level field of every payload, read as each of the types that it has.
SELECT m.topic, m.partition, m.offset, m.timestamp, m.is_event, f.key AS field, f.type,
       f.value ->> '$' AS as_text,
       if(f.type IN ('BIGINT', 'UBIGINT'), TRY_CAST(as_text AS BIGINT), NULL) AS as_long,
       TRY_CAST(as_long AS INT) AS as_int,
       if(f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(as_text AS DOUBLE), NULL) AS as_double,
       if(f.type = 'BOOLEAN', as_text = 'true', NULL) AS as_boolean
FROM ${json_messages} AS m, json_each(m.payload) AS f
