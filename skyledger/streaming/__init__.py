"""Structured Streaming jobs that incrementally update tables from a file stream of readings."""
