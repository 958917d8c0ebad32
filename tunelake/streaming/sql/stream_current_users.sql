-- Each user's profile from their latest listen.
SELECT userid, level, firstname, lastname, gender, city, state,
       min(ts) OVER (PARTITION BY userid) AS first_ts, ts AS last_ts
FROM listen_events
WHERE userid <> 0 AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC, city DESC, state DESC
) = 1
