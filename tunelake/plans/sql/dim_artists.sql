-- One row per spelling of an artist's name, and the unknown member.
WITH members (artistId, latitude, longitude, location, name) AS (
    SELECT max(artist_id), max(artist_latitude), max(artist_longitude), max(artist_location),
           translate(artist_name, '"\', '')
    FROM songs
    GROUP BY artist_name
    UNION ALL VALUES (repeat('N', 15), 0, 0, 'NA', 'NA')
)
SELECT md5(coalesce(artistId, '_dbt_utils_surrogate_key_null_')) AS artistKey, * FROM members
