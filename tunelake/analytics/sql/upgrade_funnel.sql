-- Sessions that play for free, then view the upgrade page, then submit an upgrade.
WITH played AS (
    SELECT sessionid, min(ts) AS played_at
    FROM page_view_events
    WHERE page = 'NextSong' AND level = 'free' AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY sessionid
), viewed AS (
    SELECT *, (SELECT min(ts) FROM page_view_events AS v
               WHERE v.sessionid = played.sessionid AND page = 'Upgrade' AND ts > played_at) AS viewed_at
    FROM played
), finished AS (
    SELECT *, (SELECT min(ts) FROM page_view_events AS v
               WHERE v.sessionid = viewed.sessionid AND page = 'Submit Upgrade' AND ts > viewed_at) AS submitted_at
    FROM viewed
)
SELECT played_at::DATE AS event_day, count(*) AS played, count(viewed_at) AS viewed_upgrade,
       count(submitted_at) AS submitted, count(submitted_at) / count(*) AS conversion,
       avg(epoch_us(submitted_at) - epoch_us(played_at)) / 1e6 AS mean_seconds
FROM finished
GROUP BY event_day
