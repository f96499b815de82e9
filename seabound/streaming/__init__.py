"""Streaming jobs: ingest samples as they arrive and keep thresholds current."""
