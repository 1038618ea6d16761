"""Structured Streaming jobs that process input table files as they arrive."""
