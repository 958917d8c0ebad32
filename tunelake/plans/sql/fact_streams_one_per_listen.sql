-- One row per listen with its preferred keys, or those of the unknown members.
SELECT dim_users[1] AS userKey, coalesce(dim_artists[1], md5(repeat('N', 15))) AS artistKey,
       coalesce(dim_songs[1], md5(repeat('N', 19))) AS songKey, dim_datetime[1] AS dateKey,
       coalesce(dim_location[1], md5('0.000000-0.000000-NA-NA')) AS locationKey,
       coalesce(dim_user_agents[1], md5('NA')) AS userAgentKey, ts
FROM ${event_matches}
WHERE source_table = 'listen_events'
