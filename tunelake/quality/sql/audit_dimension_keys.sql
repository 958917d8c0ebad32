-- The surrogate keys that several rows of a dimension carry, and the facts that hold them.
WITH members (dimension, surrogate_key) AS (
    SELECT 'dim_users', userKey FROM ${dim_users}
    UNION ALL SELECT 'dim_artists', artistKey FROM ${dim_artists}
    UNION ALL SELECT 'dim_songs', songKey FROM ${dim_songs}
    UNION ALL SELECT 'dim_location', locationKey FROM ${dim_location}
    UNION ALL SELECT 'dim_user_agents', userAgentKey FROM ${dim_user_agents}
), held AS (
    SELECT dimension, surrogate_key, count(*) AS facts
    FROM (
        SELECT userKey AS dim_users, artistKey AS dim_artists, songKey AS dim_songs, locationKey AS dim_location,
               userAgentKey AS dim_user_agents
        FROM ${fact_streams}
    ) UNPIVOT (surrogate_key FOR dimension IN (*))
    GROUP BY ALL
)
SELECT dimension, surrogate_key, count(*) AS copies, coalesce(max(facts), 0) AS fact_rows
FROM members LEFT JOIN held USING (dimension, surrogate_key)
GROUP BY ALL
HAVING count(*) > 1
