-- Each action with the song that its user started last in the hour before.
SELECT action.userid, action.ts, page, listen.ts AS listen_ts, artist, song
FROM (SELECT DISTINCT userid, ts, page FROM page_view_events) AS action
LEFT JOIN (SELECT * FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL) AS listen
    ON listen.userid = action.userid AND listen.ts BETWEEN action.ts - INTERVAL 60 MINUTE AND action.ts
WHERE action.userid <> 0 AND action.ts IS NOT NULL
  AND page IN ('Like', 'Submit Upgrade', 'Submit Downgrade', 'Cancel')
QUALIFY row_number() OVER (PARTITION BY action.userid, action.ts, page ORDER BY listen.ts DESC, artist, song) = 1
