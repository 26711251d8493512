"""Data sources and sinks: CSV exports and Parquet tables."""
