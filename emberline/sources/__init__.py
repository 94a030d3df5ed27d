"""Data sources and sinks: files, lake tables, SQL databases and the scoring service."""
