"""Structured Streaming jobs that consume the trade message topic."""
