-- The listens that match no, one or several rows of each dimension.
WITH counted AS (
    FROM (SELECT coalesce(len(COLUMNS('^dim_')), 0) FROM ${event_matches} WHERE source_table = 'listen_events')
    UNPIVOT (matches FOR dimension IN (*))
)
SELECT dimension, count(*) FILTER (matches = 0) AS unmatched, count(*) FILTER (matches = 1) AS matched_once,
       count(*) FILTER (matches > 1) AS matched_many,
       coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_rows
FROM unnest(['dim_users', 'dim_artists', 'dim_songs', 'dim_location', 'dim_datetime', 'dim_user_agents'])
     AS dimensions (dimension)
LEFT JOIN counted USING (dimension)
GROUP BY dimension
