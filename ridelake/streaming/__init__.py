"""Structured Streaming jobs: bronze ingest and continuously maintained gold tables."""
