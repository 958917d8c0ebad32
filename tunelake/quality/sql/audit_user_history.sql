-- The users with empty or overlapping versions, or not exactly one current one.
WITH users AS MATERIALIZED (
    SELECT userId, currentRow, rowActivationDate AS since, rowExpirationDate AS until, row_number() OVER () AS id
    FROM ${dim_users}
), overlapping AS (
    SELECT userId, count(*) AS pairs
    FROM users AS a JOIN users AS b USING (userId)
    WHERE a.id < b.id AND a.since < a.until AND b.since < b.until AND a.since < b.until AND b.since < a.until
    GROUP BY userId
)
SELECT userId, count(*) AS versions, count(*) FILTER (currentRow = 1) AS current_versions,
       count(*) FILTER ((since < until) IS NOT TRUE) AS empty_versions, coalesce(max(pairs), 0) AS overlapping_pairs
FROM users LEFT JOIN overlapping USING (userId)
GROUP BY userId
HAVING current_versions <> 1 OR empty_versions > 0 OR overlapping_pairs > 0
