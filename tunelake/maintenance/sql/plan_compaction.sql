-- The partitions with five badly sized files, or with more than one target size of them.
SELECT table_name, event_day, count(*) AS live_files, count(*) FILTER (due) AS candidate_files,
       (sum(file_size_in_bytes) FILTER (due))::BIGINT AS candidate_bytes,
       (sum(record_count) FILTER (due))::BIGINT AS candidate_records,
       greatest(1, (candidate_bytes + 536870911) // 536870912) AS planned_files
FROM (SELECT *, file_size_in_bytes NOT BETWEEN 0.75 * 536870912 AND 1.8 * 536870912 AS due FROM table_files)
WHERE deleted_snapshot_id IS NULL
GROUP BY table_name, event_day
HAVING candidate_files >= 5 OR candidate_bytes > 536870912
