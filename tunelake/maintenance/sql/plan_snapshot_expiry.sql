-- Snapshots expire after seven days, except each table's newest.
SELECT snapshot_id, table_name, committed_at,
       committed_at < '2025-01-07 03:00'
           AND row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) > 1
           AS expire
FROM table_snapshots
