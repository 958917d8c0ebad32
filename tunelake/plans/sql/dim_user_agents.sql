-- One row per user agent of a listen, and the unknown member.
WITH members (userAgent) AS (SELECT useragent FROM listen_events GROUP BY useragent UNION ALL VALUES ('NA'))
SELECT md5(coalesce(userAgent, '_dbt_utils_surrogate_key_null_')) AS userAgentKey, userAgent FROM members
