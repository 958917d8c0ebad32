-- What each commit added and removed, and its table's size afterwards.
WITH changes AS (
    SELECT added_snapshot_id AS snapshot_id, 1 AS sign, record_count, file_size_in_bytes FROM table_files
    UNION ALL SELECT deleted_snapshot_id, -1, record_count, file_size_in_bytes FROM table_files
)
SELECT snapshot_id, table_name, committed_at, operation,
       count(*) FILTER (sign = 1) AS added_files,
       coalesce(sum(record_count) FILTER (sign = 1), 0)::BIGINT AS added_records,
       count(*) FILTER (sign = -1) AS removed_files,
       coalesce(sum(record_count) FILTER (sign = -1), 0)::BIGINT AS removed_records,
       coalesce(sum(sum(sign)) OVER so_far, 0)::BIGINT AS total_files,
       coalesce(sum(sum(sign * record_count)) OVER so_far, 0)::BIGINT AS total_records,
       coalesce(sum(sum(sign * file_size_in_bytes)) OVER so_far, 0)::BIGINT AS total_bytes
FROM table_snapshots LEFT JOIN changes USING (snapshot_id)
GROUP BY snapshot_id, table_name, committed_at, operation
WINDOW so_far AS (PARTITION BY table_name ORDER BY committed_at)
