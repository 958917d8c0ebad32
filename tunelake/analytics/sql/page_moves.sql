-- Each distinct view with the page that follows it in its session, if any.
SELECT page AS from_page, lead(page) OVER (PARTITION BY sessionid ORDER BY ts, page) AS next_page
FROM (SELECT DISTINCT sessionid, ts, page FROM page_view_events)
WHERE sessionid IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
