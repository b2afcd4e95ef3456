"""Structured Streaming jobs: standing ingest and five-minute refreshes."""
