"""Incremental and Structured Streaming ingest of logger downloads."""
