-- The three event tables together.
SELECT 'listen_events' AS source_table, * FROM listen_events
UNION ALL BY NAME SELECT 'page_view_events' AS source_table, * FROM page_view_events
UNION ALL BY NAME SELECT 'auth_events' AS source_table, * FROM auth_events
