"""Structured Streaming jobs over the landing folder: incremental ingest,
deduplicated ingest, fact appends and live monitors with windowed aggregates."""
