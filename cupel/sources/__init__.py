"""Data sources and sinks: landing directories, Parquet tables and shared scratch storage."""
