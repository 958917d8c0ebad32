-- Distinct listeners of each day, its last week and its last four weeks.
WITH visits AS (
    SELECT DISTINCT userid, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY userid) AS first_day
    FROM listen_events
    WHERE userid <> 0 AND ts IS NOT NULL
)
SELECT event_day, count(*) FILTER (day = event_day) AS active_1d,
       count(DISTINCT userid) FILTER (day > event_day - 7) AS active_7d, count(DISTINCT userid) AS active_28d,
       count(*) FILTER (first_day = event_day) AS new_users, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS event_day FROM visits) JOIN visits ON day BETWEEN event_day - 27 AND event_day
GROUP BY event_day
