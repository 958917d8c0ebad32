-- The number of rows in every object of the warehouse.
SELECT 'listen_events' AS object_name, 'staging' AS kind, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'page_view_events', 'staging', count(*) FROM page_view_events
UNION ALL SELECT 'auth_events', 'staging', count(*) FROM auth_events
UNION ALL SELECT 'songs', 'seed', count(*) FROM songs
UNION ALL SELECT 'state_codes', 'seed', count(*) FROM state_codes
UNION ALL SELECT 'dim_users', 'table', count(*) FROM ${dim_users}
UNION ALL SELECT 'dim_artists', 'table', count(*) FROM ${dim_artists}
UNION ALL SELECT 'dim_songs', 'table', count(*) FROM ${dim_songs}
UNION ALL SELECT 'dim_location', 'table', count(*) FROM ${dim_location}
UNION ALL SELECT 'dim_datetime', 'table', count(*) FROM ${dim_datetime}
UNION ALL SELECT 'dim_user_agents', 'table', count(*) FROM ${dim_user_agents}
UNION ALL SELECT 'fact_streams', 'table', count(*) FROM ${fact_streams}
UNION ALL SELECT 'wide_streams', 'view', count(*) FROM ${wide_streams}
