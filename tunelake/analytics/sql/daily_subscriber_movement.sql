-- Upgrades, downgrades and paying users per day.
WITH observations AS (
    SELECT ts::DATE AS event_day, max(level) AS plan, lag(max(level)) OVER timeline AS prior,
           lead(ts::DATE) OVER timeline AS superseded_on
    FROM listen_events
    WHERE userid <> 0 AND ts IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid, ts
    WINDOW timeline AS (PARTITION BY userid ORDER BY ts)
)
SELECT event_day, count(*) FILTER (prior = 'free' AND plan = 'paid') AS upgrades,
       count(*) FILTER (prior = 'paid' AND plan = 'free') AS downgrades,
       count(*) FILTER (prior IS NULL AND plan = 'paid') AS new_paid,
       (SELECT count(*) FROM observations AS latest
        WHERE latest.plan = 'paid' AND latest.event_day <= this.event_day
          AND (latest.superseded_on <= this.event_day) IS NOT TRUE) AS paid_users
FROM observations AS this
GROUP BY event_day
