"""Structured Streaming versions of the staging and ingestion jobs."""
