-- Runs of at least five failed logins at most five minutes apart.
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > INTERVAL 5 MINUTE AS opens
    FROM (SELECT DISTINCT userid, ts FROM auth_events WHERE NOT success AND userid <> 0 AND ts IS NOT NULL)
), bursts AS (
    SELECT userid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS burst FROM marked)
    GROUP BY userid, burst
    HAVING count(*) >= 5
)
SELECT *, EXISTS (
    SELECT 1 FROM auth_events AS login
    WHERE success AND login.userid = bursts.userid AND ts BETWEEN ended_at AND ended_at + INTERVAL 5 MINUTE
) AS then_succeeded
FROM bursts
