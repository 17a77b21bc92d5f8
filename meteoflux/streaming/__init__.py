"""Structured Streaming: the replay-safe ingest job, its store and the serving refresh."""
