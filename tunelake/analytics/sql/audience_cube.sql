-- The wide view by state, gender and level, with all subtotals.
SELECT grouping(state, gender, level)::INT AS rolled_up, state, gender, level, count(*) AS streams,
       count(DISTINCT nullif(userId, 0)) AS listeners, coalesce(sum(songDuration), 0) AS seconds
FROM ${wide_streams}
GROUP BY CUBE (state, gender, level)
HAVING count(*) > 0
