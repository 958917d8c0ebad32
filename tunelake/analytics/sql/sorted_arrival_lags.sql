-- All delays between an event and its arrival, in ascending order, per topic and hour.
SELECT topic, date_trunc('hour', timestamp) AS hour_start, list_sort(list(epoch_ms(timestamp) - as_long)) AS lags
FROM ${message_fields}
WHERE is_event AND field = 'ts' AND as_long IS NOT NULL
GROUP BY ALL
