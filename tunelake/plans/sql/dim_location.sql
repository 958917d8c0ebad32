-- One row per place of a listen, and the unknown member.
WITH members (city, stateCode, stateName, latitude, longitude) AS (
    SELECT DISTINCT city, coalesce(statecode, 'NA'), coalesce(statename, 'NA'), lat, lon
    FROM listen_events LEFT JOIN state_codes ON statecode = state
    UNION ALL VALUES ('NA', 'NA', 'NA', 0, 0)
)
SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [latitude::DECIMAL(18, 6)::TEXT, longitude::DECIMAL(18, 6)::TEXT, city, stateName]
       ], '-')) AS locationKey, *
FROM members
