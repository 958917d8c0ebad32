-- Users whose consecutive listens are more than 500 km and at most thirty minutes apart.
WITH moves AS (
    SELECT userid, ts, ts - lag(ts) OVER timeline AS pause,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(lat - lag(lat) OVER timeline) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER timeline))
                   * sin(radians(lon - lag(lon) OVER timeline) / 2) ^ 2
           ))) AS km
    FROM (SELECT DISTINCT userid, ts, lat, lon FROM listen_events)
    WHERE userid <> 0 AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    WINDOW timeline AS (PARTITION BY userid ORDER BY ts, lat, lon)
)
SELECT userid, count(*) AS jumps, max(km) AS max_km, min(ts) AS first_jump_at
FROM moves
WHERE pause <= INTERVAL 30 MINUTE AND km > 500
GROUP BY userid
