-- Listens and song page views paired off one to one, per day.
WITH heard AS (SELECT userid, ts, artist, song FROM listen_events),
viewed AS (SELECT userid, ts, artist, song FROM page_view_events WHERE page = 'NextSong'),
sides AS (
    SELECT ts, 'listen' AS side FROM heard
    UNION ALL SELECT ts, 'view' FROM viewed
    UNION ALL SELECT ts, 'both' FROM (FROM heard INTERSECT ALL FROM viewed)
)
SELECT ts::DATE AS event_day, count(*) FILTER (side = 'listen') AS listens,
       count(*) FILTER (side = 'view') AS song_views, count(*) FILTER (side = 'both') AS matched,
       listens - matched AS only_listens, song_views - matched AS only_views
FROM sides
GROUP BY event_day
