-- Every hour of every day with a listen, with its trailing day and the week before.
WITH busy AS (
    SELECT date_trunc('hour', ts) AS clock_hour, count(*) AS n, count(*) FILTER (level = 'paid') AS paid,
           count(DISTINCT nullif(userid, 0)) AS users
    FROM listen_events
    WHERE ts IS NOT NULL
    GROUP BY ALL
), hours AS (SELECT DISTINCT clock_hour::DATE + to_hours(unnest(range(24))) AS hour_start FROM busy)
SELECT hour_start, isodow(hour_start) > 5 AS weekend, coalesce(n, 0) AS plays, coalesce(paid, 0) AS paid_plays,
       coalesce(users, 0) AS listeners,
       (SELECT coalesce(sum(past.n), 0)::BIGINT FROM busy AS past
        WHERE past.clock_hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start) AS plays_24h,
       (SELECT coalesce(sum(past.n), 0)::BIGINT FROM busy AS past
        WHERE past.clock_hour = hour_start - INTERVAL 168 HOUR) AS plays_week_before
FROM hours LEFT JOIN busy ON clock_hour = hour_start
