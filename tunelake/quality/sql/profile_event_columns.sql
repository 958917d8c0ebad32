-- Nulls, cardinality, skew and longest text of every column of the event tables.
WITH cells AS (
    SELECT 'listen_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM listen_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'page_view_events', *
    FROM (SELECT COLUMNS(*)::TEXT FROM page_view_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'auth_events', *
    FROM (SELECT COLUMNS(*)::TEXT FROM auth_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_name IN (
           'artist', 'song', 'auth', 'level', 'city', 'state', 'useragent', 'lastname', 'firstname', 'gender',
           'page', 'method'
       )))::INT AS max_length
FROM (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
