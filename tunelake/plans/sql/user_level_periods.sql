-- Each user's unbroken runs of one level, over all three event types.
WITH observations AS (
    SELECT userid, ts, max(level) AS plan,
           plan IS DISTINCT FROM lag(max(level)) OVER (PARTITION BY userid ORDER BY ts) AS opens
    FROM ${all_events}
    WHERE userid <> 0 AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
)
SELECT userid, run::INT AS version, plan AS level, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY userid ORDER BY run) AS valid_to, valid_to IS NULL AS is_current,
       count(*) AS observations
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS run FROM observations)
GROUP BY userid, run, plan
