-- The share of each sign-up week's listeners that is active in each later week.
WITH users AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT userid, date_trunc('week', make_timestamp_ms(min(registration)))::DATE AS cohort_week
        FROM listen_events
        WHERE userid <> 0 AND registration IS NOT NULL
        GROUP BY userid
    )
)
SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT userid) AS active_users, active_users / cohort_size AS retention
FROM listen_events JOIN users USING (userid)
WHERE ts >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
