-- Every listen once.
SELECT DISTINCT * FROM listen_events
