-- The chance of reaching a submitted upgrade from each page, added up move by move until it vanishes.
WITH RECURSIVE moves AS MATERIALIZED (
    WITH page_view_events AS (SELECT * FROM main.page_view_events WHERE level = 'free')
    SELECT from_page, next_page, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
    FROM ${page_moves}
    GROUP BY from_page, next_page
), arrivals (page, chance) AS (
    SELECT 'Submit Upgrade', 1::DOUBLE
    UNION ALL
    SELECT from_page, sum(probability * chance)
    FROM moves JOIN arrivals ON page = next_page
    WHERE from_page <> 'Submit Upgrade'
    GROUP BY from_page
    HAVING sum(probability * chance) > 1e-18
)
SELECT from_page AS page, sum(transitions)::BIGINT AS views,
       (SELECT coalesce(sum(chance), 0) FROM arrivals WHERE arrivals.page = from_page) AS probability
FROM moves
GROUP BY from_page
