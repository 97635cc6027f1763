"""Structured Streaming jobs: receipt ingestion, hourly revenue, visit sessions, member change apply."""
