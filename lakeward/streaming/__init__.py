"""Structured Streaming jobs: reading ingestion, hourly critical alerts, permission-change feed."""
