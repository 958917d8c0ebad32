-- Every message with a map `f` from field names to their readings.
SELECT m.*, fields.f
FROM ${json_messages} AS m
LEFT JOIN (
    SELECT topic, partition, "offset", map_from_entries(list((field, each))) AS f
    FROM ${message_fields} AS each
    GROUP BY topic, partition, "offset"
) AS fields USING (topic, partition, "offset")
