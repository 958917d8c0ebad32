-- How trimming the state codes, and then merging the newer songs, changes each table that depends on them.
WITH trimmed AS (SELECT trim(statecode, ' ') AS statecode, min(statename) AS statename FROM state_codes GROUP BY 1),
merged AS (SELECT * EXCLUDE (outcome) FROM ${upsert_song_catalog}),
editions AS (
    SELECT 0 AS edition, * FROM ${seeded_rows}
    UNION ALL SELECT 1, * FROM (WITH state_codes AS (FROM trimmed) FROM ${seeded_rows})
    UNION ALL SELECT 2, * FROM (WITH state_codes AS (FROM trimmed), songs AS (FROM merged) FROM ${seeded_rows})
),
reloads AS (
    SELECT 'state_codes' AS seed, 1 AS makes, unnest(['state_codes', 'dim_location', 'fact_streams']) AS table_name
    UNION ALL SELECT 'songs', 2, unnest(['songs', 'dim_artists', 'dim_songs', 'fact_streams'])
),
counts AS (
    SELECT seed, table_name, count(*) FILTER (edition = makes - 1) AS was, count(*) FILTER (edition = makes) AS now
    FROM reloads LEFT JOIN editions USING (table_name)
    GROUP BY seed, table_name, content
)
SELECT seed, table_name, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after,
       sum(greatest(was - now, 0))::BIGINT AS rows_removed, sum(greatest(now - was, 0))::BIGINT AS rows_added
FROM counts GROUP BY ALL
