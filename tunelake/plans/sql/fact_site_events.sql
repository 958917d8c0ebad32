-- One row per page view and login with its preferred keys.
SELECT source_table, ts, dim_users[1] AS userKey, dim_datetime[1] AS dateKey, dim_location[1] AS locationKey,
       dim_user_agents[1] AS userAgentKey, page, status, success
FROM ${event_matches}
WHERE source_table <> 'listen_events'
