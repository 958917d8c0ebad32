-- Every listen with its smallest catalogue ids and its state's name.
WITH catalogue AS (
    SELECT translate(artist_name, '"\', '') AS name, title, song_id, artist_id
    FROM songs
    QUALIFY row_number() OVER (PARTITION BY name, title ORDER BY song_id, artist_id) = 1
)
SELECT ts, userid, artist, song, song_id, artist_id, coalesce(statename, 'NA') AS state_name
FROM listen_events
LEFT JOIN catalogue ON name = translate(artist, '"\', '') AND title = song
LEFT JOIN state_codes ON statecode = state
