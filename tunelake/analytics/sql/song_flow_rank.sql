-- Twenty passes of PageRank over the moves from song to song.
WITH RECURSIVE plays AS MATERIALIZED ${consecutive_plays},
edges AS MATERIALIZED (
    SELECT artist, song, next_artist, next_song, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
    FROM plays
    WHERE artist <> next_artist OR song <> next_song
    GROUP BY artist, song, next_artist, next_song
), nodes AS MATERIALIZED (
    SELECT artist, song, count(*) OVER () AS n,
           bool_or(artist <> next_artist OR song <> next_song) IS NOT TRUE AS dead_end
    FROM plays
    GROUP BY artist, song
), passes (pass, artist, song, dead_end, in_weight, score) AS (
    SELECT 0, artist, song, dead_end, 0::BIGINT, 1 / n FROM nodes
    UNION ALL
    SELECT pass + 1, artist, song, dead_end, coalesce(inflow, 0)::BIGINT,
           0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM (SELECT max(pass) AS pass, coalesce(sum(score) FILTER (dead_end), 0) AS stranded FROM passes)
    JOIN nodes ON pass < 20
    LEFT JOIN (
        SELECT next_artist, next_song, sum(weight) AS inflow, sum(share * score) AS received
        FROM edges JOIN passes USING (artist, song)
        GROUP BY next_artist, next_song
    ) ON artist = next_artist AND song = next_song
)
SELECT artist, song, in_weight, score FROM passes WHERE pass = 20
