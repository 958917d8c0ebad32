-- The wide view with the listens on the broker in the place of those in the lake.
WITH listen_events AS MATERIALIZED (SELECT * EXCLUDE (year, month, hour, day) FROM ${ingest_listens_to_table})
SELECT * FROM ${wide_streams}
