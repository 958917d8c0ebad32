-- The catalogue with the last delivered line of each song in the place of its rows.
WITH winners AS (
    SELECT * EXCLUDE (line_id) FROM ${delivered_songs}
    WHERE song_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY song_id)
)
SELECT *, 'kept' AS outcome FROM songs ANTI JOIN winners USING (song_id)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN songs USING (song_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN songs USING (song_id)
