-- One row per catalogue row, and the unknown member.
WITH members (songId, artistName, duration, key, keyConfidence, loudness, songHotness, tempo, title, year) AS (
    SELECT song_id, translate(artist_name, '"\', ''), duration, key, key_confidence, loudness, song_hotttnesss,
           tempo, title, year
    FROM songs
    UNION ALL VALUES (repeat('N', 19), 'NA', 0, -1, -1, -1, -1, -1, 'NA', 0)
)
SELECT md5(coalesce(songId, '_dbt_utils_surrogate_key_null_')) AS songKey, * FROM members
