-- One row per listen and combination of the keys that it matches.
SELECT userKey, artistKey, songKey, dateKey, locationKey, userAgentKey, ts
FROM (SELECT * FROM ${event_matches} WHERE source_table = 'listen_events'),
     unnest(coalesce(dim_users, [NULL])) AS users (userKey),
     unnest(coalesce(dim_artists, [NULL])) AS artists (artistKey),
     unnest(coalesce(dim_songs, [NULL])) AS titles (songKey),
     unnest(coalesce(dim_datetime, [NULL])) AS hours (dateKey),
     unnest(coalesce(dim_location, [NULL])) AS places (locationKey),
     unnest(coalesce(dim_user_agents, [NULL])) AS agents (userAgentKey)
