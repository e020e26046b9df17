"""Structured Streaming jobs: publishers, subscribers and live tables."""
