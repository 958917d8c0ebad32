-- Each hour's greatest number of running streams.
WITH streams AS (
    SELECT date_trunc('second', ts) AS since, since + to_seconds(ceil(duration)) AS until
    FROM listen_events
    WHERE ts IS NOT NULL AND duration > 0 AND duration <= 86400
), moments AS (
    SELECT moment, count(*) FILTER (change = 1) AS starts, sum(sum(change)) OVER (ORDER BY moment) AS running
    FROM (SELECT since AS moment, 1 AS change FROM streams UNION ALL SELECT until, -1 FROM streams)
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, sum(starts)::BIGINT AS started,
       max(running)::BIGINT AS peak_streams, first(moment ORDER BY running DESC, moment) AS peak_at
FROM moments
WHERE starts > 0
GROUP BY hour_start
