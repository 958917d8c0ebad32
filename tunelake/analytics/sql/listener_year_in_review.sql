-- Each listener's totals, longest streak and favourites per year, and their rank among the favourite's fans.
WITH plays AS (
    SELECT userid, year(ts)::INT AS year, ts, artist, song, greatest(max(duration), 0) AS seconds
    FROM listen_events
    WHERE userid <> 0 AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY userid, ts, artist, song
),
totals AS (
    SELECT userid, year, count(*) AS plays, sum(seconds) AS seconds, count(DISTINCT artist) AS artists
    FROM plays GROUP BY ALL
),
days AS (
    SELECT DISTINCT userid, year, ts::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY userid, year ORDER BY day))::INT AS streak
    FROM plays
),
streaks AS (
    SELECT userid, year, max(length)::INT AS longest_streak
    FROM (SELECT userid, year, streak, count(*) AS length FROM days GROUP BY ALL) GROUP BY ALL
),
top_artists AS (
    SELECT userid, year, artist AS top_artist, count(*) AS top_artist_plays,
           count(*) OVER (PARTITION BY year, artist) AS fans,
           rank() OVER (PARTITION BY year, artist ORDER BY count(*) DESC) AS fan_rank
    FROM plays GROUP BY userid, year, artist
    QUALIFY row_number() OVER (PARTITION BY userid, year ORDER BY count(*) DESC, artist) = 1
),
top_songs AS (
    SELECT userid, year, artist AS top_song_artist, song AS top_song
    FROM plays GROUP BY userid, year, artist, song
    QUALIFY row_number() OVER (PARTITION BY userid, year ORDER BY count(*) DESC, artist, song) = 1
)
SELECT totals.*, longest_streak, top_artist, top_artist_plays, top_song_artist, top_song, fans, fan_rank
FROM totals JOIN streaks USING (userid, year) JOIN top_artists USING (userid, year) JOIN top_songs USING (userid, year)
