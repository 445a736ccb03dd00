"""Structured Streaming versions of the ingest, merge, round-trip and dedupe jobs."""
