-- Every event message, parsed by the schema of its topic.
WITH repairs AS ${repair_song_text},
events AS (
    SELECT *, topic = 'listen_events' AS listen, topic = 'page_view_events' AS page_view,
           topic = 'auth_events' AS login, make_timestamp_ms(f['ts'].as_long) AS ts
    FROM ${message_maps}
    WHERE is_event
)
SELECT topic, ts, if(listen, f['sessionid'].as_int, f['sessionId'].as_int) AS sessionId,
       if(page_view, f['page'].as_text, NULL) AS page, if(login, NULL, f['auth'].as_text) AS auth,
       if(page_view, f['method'].as_text, NULL) AS method, if(page_view, f['status'].as_int, NULL) AS status,
       f['level'].as_text AS level, f['itemInSession'].as_int AS itemInSession, f['city'].as_text AS city,
       f['zip'].as_int AS zip, f['state'].as_text AS state, f['userAgent'].as_text AS userAgent,
       f['lon'].as_double AS lon, f['lat'].as_double AS lat,
       if(listen, f['userId'].as_long, f['userId'].as_int) AS userId, f['lastName'].as_text AS lastName,
       f['firstName'].as_text AS firstName, f['gender'].as_text AS gender,
       f['registration'].as_long AS registration, artists.repaired_text AS artist, titles.repaired_text AS song,
       if(login, NULL, f['duration'].as_double) AS duration, if(login, f['success'].as_boolean, NULL) AS success,
       year(ts)::INT AS year, month(ts)::INT AS month, hour(ts)::INT AS hour, day(ts)::INT AS day
FROM events
LEFT JOIN repairs AS artists ON artists.raw_text = if(login, NULL, f['artist'].as_text)
LEFT JOIN repairs AS titles ON titles.raw_text = if(login, NULL, f['song'].as_text)
