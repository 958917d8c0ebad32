-- Each observation whose level differs from the user's one before.
SELECT userid, ts AS changed_at, lag(ts) OVER timeline AS previous_ts,
       lag(max(level)) OVER timeline AS old_level, max(level) AS new_level
FROM listen_events
WHERE userid <> 0 AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY userid, ts
WINDOW timeline AS (PARTITION BY userid ORDER BY ts)
QUALIFY old_level <> new_level
