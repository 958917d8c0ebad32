"""A Spark data lake for music streaming events: ingestion, star schema, table maintenance, reports and models."""

__version__ = "0.1.0"
