-- The removed files during whose life no kept snapshot was committed.
SELECT file_path, file.table_name, file_size_in_bytes, removal.committed_at AS removed_at
FROM table_files AS file
JOIN table_snapshots AS addition ON addition.snapshot_id = added_snapshot_id
JOIN table_snapshots AS removal ON removal.snapshot_id = deleted_snapshot_id
WHERE NOT EXISTS (
    SELECT 1 FROM ${plan_snapshot_expiry} AS kept
    WHERE NOT kept.expire AND kept.table_name = file.table_name
      AND kept.committed_at >= addition.committed_at AND kept.committed_at < removal.committed_at
)
