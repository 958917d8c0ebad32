"""Data quality checks that show where events are dropped, duplicated, malformed or fanned out in the pipeline."""
