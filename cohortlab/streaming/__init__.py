"""Structured Streaming jobs: ingestion, scoring and online model updates."""
