-- The users, artists, songs and cities with at least half a percent of the listens.
SELECT column_name, key_value, count(*) AS estimated_rows
FROM (SELECT userid::TEXT AS userid, artist, song, city FROM listen_events)
     UNPIVOT (key_value FOR column_name IN (*))
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM listen_events)
