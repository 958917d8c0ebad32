-- One row per person, registration, level and run of that level; users 0 and 1 also get lasting rows.
WITH seen AS (
    SELECT DISTINCT {'id': userid, 'first': firstname, 'last': lastname, 'gender': gender} AS person,
           registration, level, ts
    FROM listen_events
), changes AS (
    SELECT *, level <> lag(level) OVER (PARTITION BY person ORDER BY ts, level, registration) AS changed
    FROM seen
    WHERE person.id <> 0
), runs AS (
    SELECT person, registration, level, run, min(ts)::DATE AS since
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY person ORDER BY ts) AS run FROM changes)
    GROUP BY ALL
), versions AS (
    SELECT person, registration, level, since,
           lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY person ORDER BY run, since, registration, level)
               AS until,
           run = max(run) OVER (PARTITION BY person) AS is_current
    FROM runs
    UNION ALL
    SELECT person, registration, level, min(ts)::DATE, DATE '9999-12-31', true
    FROM seen
    WHERE person.id IN (0, 1)
    GROUP BY person, registration, level
)
SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [person.id::TEXT, since::TEXT, level]
       ], '-')) AS userKey,
       person.id AS userId, person.first AS firstName, person.last AS lastName, person.gender AS gender, level,
       registration, since AS rowActivationDate, until AS rowExpirationDate, is_current::INT AS currentRow
FROM versions
