-- The moves from page to page within sessions.
SELECT from_page, coalesce(next_page, '(end)') AS to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM ${page_moves}
GROUP BY from_page, to_page
