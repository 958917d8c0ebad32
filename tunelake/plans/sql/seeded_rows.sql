-- As text, every row of the seeds and of the tables built from them.
SELECT 'state_codes' AS table_name, t::TEXT AS content FROM state_codes AS t
UNION ALL SELECT 'songs', t::TEXT FROM songs AS t
UNION ALL SELECT 'dim_location', t::TEXT FROM ${dim_location} AS t
UNION ALL SELECT 'dim_artists', t::TEXT FROM ${dim_artists} AS t
UNION ALL SELECT 'dim_songs', t::TEXT FROM ${dim_songs} AS t
UNION ALL SELECT 'fact_streams', t::TEXT FROM ${fact_streams} AS t
