-- The hourly rate of server errors against that of the 24 hours before.
WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
           count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
    FROM page_view_events
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
)
SELECT *, server_errors / requests AS error_rate,
       sum(server_errors) OVER past / sum(requests) OVER past AS baseline_rate,
       (server_errors >= 3 AND server_errors * sum(requests) OVER past > 5 * requests * sum(server_errors) OVER past)
           IS TRUE AS spike
FROM hours
WINDOW past AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
