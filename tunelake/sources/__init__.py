"""Data sources and sinks: topics, files, seeds, staging and persisted tables."""
