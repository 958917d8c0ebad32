"""Structured Streaming jobs: topic ingestion and tables that are updated incrementally per micro-batch."""
