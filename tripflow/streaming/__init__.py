"""Structured Streaming jobs: the file ingest and the running trip reports."""
