-- Each song's five most frequent companions in sessions.
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist, song) AS sessions
    FROM (SELECT DISTINCT sessionid, artist, song FROM listen_events)
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT a.artist, a.song,
       (row_number() OVER (PARTITION BY a.artist, a.song ORDER BY count(*) DESC, b.artist, b.song))::INT AS position,
       b.artist AS other_artist, b.song AS other_song, count(*) AS shared_sessions,
       count(*) / sqrt(a.sessions * b.sessions) AS cosine
FROM heard AS a JOIN heard AS b USING (sessionid)
WHERE a.artist <> b.artist OR a.song <> b.song
GROUP BY a.artist, a.song, a.sessions, b.artist, b.song, b.sessions
HAVING count(*) >= 2
QUALIFY position <= 5
