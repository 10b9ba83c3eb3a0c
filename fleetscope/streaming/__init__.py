"""Structured Streaming jobs: OTLP ingest, archive, hot window, minute rollups, live health."""
