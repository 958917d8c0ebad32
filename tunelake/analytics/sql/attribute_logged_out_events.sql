-- Each event without a known user, with the next user seen in its session, or else the last one before it.
WITH events AS (SELECT source_table, sessionid, ts, userid FROM ${all_events}),
sightings AS (
    SELECT sessionid, ts, min(userid) AS userid FROM events WHERE userid <> 0 AND ts IS NOT NULL GROUP BY ALL
),
nameless AS (SELECT * FROM events WHERE coalesce(userid, 0) = 0),
answers AS (
    SELECT n.sessionid, n.ts, s.userid AS resolved_userid, s.ts AS sighted_at
    FROM (SELECT DISTINCT sessionid, ts FROM nameless) AS n JOIN sightings AS s USING (sessionid)
    QUALIFY row_number() OVER (
        PARTITION BY n.sessionid, n.ts ORDER BY s.ts < n.ts, abs(epoch_us(s.ts) - epoch_us(n.ts))
    ) = 1
)
SELECT * FROM nameless LEFT JOIN answers USING (sessionid, ts)
