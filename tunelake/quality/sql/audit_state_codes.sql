-- The states of listens that the lookup lacks, and the listed code that each resembles.
SELECT state, count(*) AS plays, count(DISTINCT nullif(userid, 0)) AS listeners,
       (SELECT min(statecode) FROM state_codes WHERE lower(trim(statecode, ' ')) = lower(trim(state, ' ')))
           AS likely_code
FROM listen_events
WHERE state IS NOT NULL AND state NOT IN (SELECT statecode FROM state_codes)
GROUP BY state
