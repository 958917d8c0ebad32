-- Artists' monthly shares of paid listening.
WITH plays AS (
    SELECT DISTINCT date_trunc('month', ts)::DATE AS month_start, userid, ts, artist, song, duration
    FROM listen_events
    WHERE level = 'paid' AND duration > 0 AND userid <> 0 AND ts IS NOT NULL AND artist IS NOT NULL
), weighed AS (
    SELECT *, duration / sum(duration) OVER (PARTITION BY month_start) AS of_pool,
           duration / sum(duration) OVER (PARTITION BY month_start, userid)
               / count(DISTINCT userid) OVER (PARTITION BY month_start) AS of_votes
    FROM plays
)
SELECT month_start, artist, count(*) AS plays, sum(duration) AS seconds, sum(of_pool) AS pooled_share,
       sum(of_votes) AS listener_share
FROM weighed
GROUP BY ALL
