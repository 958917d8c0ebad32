-- Each successful login with its session's first listen of the next thirty minutes.
SELECT login.userid, login.sessionid, login.ts AS login_ts, min(listen.ts) AS first_listen_ts,
       (epoch_us(min(listen.ts)) - epoch_us(login.ts)) / 1e6 AS wait_seconds
FROM auth_events AS login
LEFT JOIN listen_events AS listen
    ON listen.userid = login.userid AND listen.sessionid = login.sessionid
    AND listen.ts BETWEEN login.ts AND login.ts + INTERVAL 30 MINUTE
WHERE login.success AND login.userid IS NOT NULL AND login.sessionid IS NOT NULL AND login.ts IS NOT NULL
GROUP BY login.userid, login.sessionid, login.ts
