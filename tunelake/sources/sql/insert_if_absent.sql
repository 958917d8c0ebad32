-- Each user from the first event table that has them.
SELECT userid AS id, source_table, min(ts) AS first_ts
FROM ${all_events}
WHERE userid IS NOT NULL
GROUP BY userid, source_table
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY list_position(['auth_events', 'listen_events', 'page_view_events'], source_table)
) = 1
