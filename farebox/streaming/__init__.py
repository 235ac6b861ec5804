"""Structured Streaming jobs: restartable ingest and running counters over arriving trip files."""
