-- The event messages that are more than ten minutes behind an earlier offset of their partition.
SELECT topic, partition, "offset", make_timestamp_ms(as_long) AS event_ts,
       max(as_long) OVER (
           PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - as_long AS behind_ms
FROM ${message_fields}
WHERE is_event AND field = 'ts' AND as_long IS NOT NULL
QUALIFY behind_ms > 600000
