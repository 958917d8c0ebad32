-- The numbers that the daily sketches estimate.
SELECT artist, period, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT artist, userid, ts, unnest([strftime(ts, '%Y-%m'), 'all']) AS period FROM listen_events)
WHERE userid <> 0 AND ts IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
