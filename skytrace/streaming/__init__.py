"""Structured Streaming jobs: history append, windowed aggregates, latest positions."""
