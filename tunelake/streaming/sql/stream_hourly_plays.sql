-- Plays and listening time per hour, state and level.
SELECT date_trunc('hour', ts) AS hour_start, state, level, count(*) AS plays,
       coalesce(sum(duration) FILTER (duration > 0), 0) AS seconds, max(ts) AS last_ts
FROM listen_events
WHERE ts IS NOT NULL
GROUP BY ALL
