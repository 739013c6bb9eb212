"""Restartable incremental loads of the hourly feed with Structured Streaming."""
