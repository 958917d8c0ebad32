-- The listens in the lake together with those still on the broker.
SELECT * FROM main.listen_events
UNION ALL BY NAME SELECT * EXCLUDE (year, month, hour, day) FROM ${ingest_listens_to_table}
