-- How often each song is skipped.
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (skipped) AS skips, skips / judged_plays AS skip_rate
FROM ${consecutive_plays}
WHERE skipped IS NOT NULL
GROUP BY artist, song
