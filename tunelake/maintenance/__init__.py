"""Maintenance of the lake and the listens table: inventory, compaction, expiry and backfill."""
