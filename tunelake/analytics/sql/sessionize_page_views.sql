-- Each user's page views, cut at pauses of more than thirty minutes.
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts, page) > INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT userid, ts, page FROM page_view_events)
    WHERE userid <> 0 AND ts IS NOT NULL AND page IS NOT NULL
)
SELECT userid, (pauses + 1)::INT AS visit_number, min(ts) AS started_at, max(ts) AS ended_at,
       first(page ORDER BY ts, page) AS entry_page, last(page ORDER BY ts, page) AS exit_page,
       count(*) AS views, count(*) FILTER (page = 'NextSong') AS songs
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts, page) AS pauses FROM marked)
GROUP BY userid, pauses
