-- What the stages hold if none of them loses, repeats or alters an event.
SELECT topic, ts::DATE AS event_day, count(*) AS on_broker, count(*) AS in_lake, count(*) AS in_staging,
       true AS identical
FROM ${ingest_topics_to_lake}
GROUP BY topic, event_day
