"""Structured Streaming jobs over the report and prediction topics."""
