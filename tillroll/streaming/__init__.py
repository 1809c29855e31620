"""Structured Streaming jobs: statements and warehouse exports ingested as they arrive."""
