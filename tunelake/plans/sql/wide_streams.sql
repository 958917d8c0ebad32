-- Every fact with each combination of the dimension rows that carry its keys.
SELECT userKey, artistKey, songKey, dateKey, locationKey, ts AS timestamp, firstName, lastName, gender, level,
       userId, currentRow AS currentUserRow, duration AS songDuration, tempo, title AS songName, city,
       stateName AS state, place.latitude, place.longitude, date AS dateHour, dayOfMonth, dayOfWeek,
       artist.latitude AS artistLatitude, artist.longitude AS artistLongitude, name AS artistName
FROM ${fact_streams}
JOIN ${dim_user_agents} USING (userAgentKey)
JOIN ${dim_users} USING (userKey)
JOIN ${dim_artists} AS artist USING (artistKey)
JOIN ${dim_songs} USING (songKey)
JOIN ${dim_datetime} USING (dateKey)
JOIN ${dim_location} AS place USING (locationKey)
