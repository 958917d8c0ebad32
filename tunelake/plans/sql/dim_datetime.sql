-- Every hour from October 2018 to the end of the run date.
SELECT epoch(date)::BIGINT AS dateKey, date, isodow(date)::INT AS dayOfWeek, day(date)::INT AS dayOfMonth,
       week(date)::INT AS weekOfYear, month(date)::INT AS month, year(date)::INT AS year,
       isodow(date) > 5 AS weekendFlag
FROM range(TIMESTAMP '2018-10-01', TIMESTAMP '2025-01-15', INTERVAL 1 HOUR) AS hours (date)
