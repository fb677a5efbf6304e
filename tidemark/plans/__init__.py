"""Multi-step jobs: API ingestion, mart build, replay and backfill."""
