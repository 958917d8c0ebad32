-- Every message of the listens topic, parsed.
SELECT artist, song, duration, ts, sessionId AS sessionid, auth, level, itemInSession, city, zip, state,
       userAgent, lon, lat, userId, lastName, firstName, gender, registration, year, month, hour, day
FROM ${ingest_topics_to_lake}
WHERE topic = 'listen_events'
