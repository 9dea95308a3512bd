"""Structured Streaming versions of ingestion, preparation, counting and scoring."""
