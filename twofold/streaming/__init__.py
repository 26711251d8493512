"""Structured Streaming jobs for ingestion, cleaning, scoring and monitoring."""
