-- Every event with the list of keys that it matches in each dimension, the preferred one first.
WITH users AS ${dim_users}, artists AS ${dim_artists}, titles AS ${dim_songs}, hours AS ${dim_datetime},
places AS ${dim_location}, agents AS ${dim_user_agents}
SELECT e.source_table, e.ts, e.page, e.status, e.success,
       (SELECT list(userKey ORDER BY rowActivationDate DESC, userKey) FROM users AS u
        WHERE u.userId = e.userid AND rowActivationDate <= e.day AND e.day < rowExpirationDate) AS dim_users,
       (SELECT list(artistKey ORDER BY artistKey) FROM artists WHERE name = e.performer) AS dim_artists,
       (SELECT list(songKey ORDER BY songKey) FROM titles
        WHERE artistName = e.performer AND title = e.song) AS dim_songs,
       (SELECT list(dateKey) FROM hours WHERE date = e.hour) AS dim_datetime,
       (SELECT list(locationKey ORDER BY locationKey) FROM places AS p
        WHERE p.city = e.city AND stateCode = e.state AND latitude = e.lat AND longitude = e.lon) AS dim_location,
       (SELECT list(userAgentKey) FROM agents AS a WHERE a.userAgent = e.useragent) AS dim_user_agents
FROM (
    SELECT *, ts::DATE AS day, date_trunc('hour', ts) AS hour, translate(artist, '"\', '') AS performer
    FROM ${all_events}
) AS e
