-- What the lake holds for each topic and hour, however it is spread over files.
SELECT topic, year, month, day, hour, count(*) AS row_count, count(DISTINCT userId) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ${ingest_topics_to_lake}
GROUP BY ALL
