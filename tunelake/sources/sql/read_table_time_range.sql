-- The listens around New Year.
SELECT * FROM listen_events WHERE ts >= '2024-12-30 18:00' AND ts < '2025-01-02 06:00'
