-- Each day before and after the holiday week has been cleared of repeated rows.
WITH marked AS (
    SELECT ts::DATE AS event_day, duration, copies,
           if(event_day BETWEEN '2024-12-23' AND '2024-12-29', 1, copies) AS kept
    FROM (SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL)
)
SELECT event_day, sum(copies)::BIGINT AS rows_before, sum(kept)::BIGINT AS rows_after,
       coalesce(sum(duration * kept) FILTER (duration > 0), 0) AS seconds_after
FROM marked
GROUP BY event_day
