-- Each week's top twenty songs with last week's position.
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INT AS position
    FROM (
        SELECT date_trunc('week', ts)::DATE AS week_start, artist, song, count(*) AS plays
        FROM listen_events
        WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.week_start, this.position, this.artist, this.song, this.plays, prior.position AS previous_position,
       (count(*) OVER (PARTITION BY this.artist, this.song ORDER BY this.week_start))::INT AS weeks_on_chart
FROM ranked AS this
LEFT JOIN ranked AS prior
    ON prior.week_start = this.week_start - 7 AND prior.artist = this.artist AND prior.song = this.song
WHERE this.position <= 20
