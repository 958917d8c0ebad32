-- Every lake row once, with the columns that staging keeps.
SELECT source_table, ts, page, auth, method, status::BIGINT AS status, level, city, state,
       useragent AS userAgent, lon, lat, userid AS userId, lastname AS lastName, firstname AS firstName,
       gender, registration, artist, song, duration, success
FROM ${all_events}
