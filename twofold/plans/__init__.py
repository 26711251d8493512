"""Pipelines built from operators and models: validation, tuning and end-to-end studies."""
