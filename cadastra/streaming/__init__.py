"""Structured Streaming jobs that keep live tables current from change logs."""
