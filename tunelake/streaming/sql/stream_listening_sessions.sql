-- Each user's listens, cut at pauses of more than thirty minutes.
WITH marked AS (
    SELECT userid, ts, duration,
           ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > INTERVAL 30 MINUTE AS opens
    FROM listen_events
    WHERE userid <> 0 AND ts IS NOT NULL
)
SELECT userid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS plays,
       coalesce(sum(duration) FILTER (duration > 0), 0) AS seconds
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS session FROM marked)
GROUP BY userid, session
