-- Every hour of the calendar with its number of listens.
SELECT hours.*, count(ts) AS plays
FROM ${dim_datetime} AS hours LEFT JOIN listen_events ON date_trunc('hour', ts) = date
GROUP BY ALL
