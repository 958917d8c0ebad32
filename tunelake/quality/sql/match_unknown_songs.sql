-- Played songs that miss the catalogue, with the artist's nearest title within two edits.
-- `levenshtein` counts bytes, so each pair's characters are first renamed to one-byte ones.
WITH catalogue AS (SELECT song_id, title, translate(artist_name, '"\', '') AS name FROM songs),
missing AS (
    SELECT artist, song, count(*) AS plays
    FROM listen_events ANTI JOIN catalogue ON name = translate(artist, '"\', '') AND title = song
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT artist, song, song_id, regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS played,
           regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS listed, list_distinct(played || listed) AS letters
    FROM missing JOIN catalogue ON lower(trim(name, ' ')) = lower(trim(translate(artist, '"\', ''), ' '))
    WHERE song_id IS NOT NULL AND title IS NOT NULL
), nearest AS (
    SELECT artist, song, song_id, levenshtein(
        array_to_string(['-'] || [chr(list_position(letters, c)) FOR c IN played], ''),
        array_to_string(['-'] || [chr(list_position(letters, c)) FOR c IN listed], '')
    )::INT AS distance
    FROM pairs
    QUALIFY distance <= 2 AND row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id) = 1
)
SELECT artist, song, plays, song_id, distance FROM missing LEFT JOIN nearest USING (artist, song)
