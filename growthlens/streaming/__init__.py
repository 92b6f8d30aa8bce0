"""Restartable Structured Streaming jobs."""
