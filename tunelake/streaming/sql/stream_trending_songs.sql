-- The top ten songs of 24-hour windows that start every six hours.
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(back) AS window_start, artist, song, count(*) AS plays
    FROM (SELECT ts, artist, song, unnest([0, 6, 12, 18]) AS back FROM listen_events)
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, artist, song))::INT AS position,
       artist, song, plays
FROM counts
QUALIFY position <= 10
