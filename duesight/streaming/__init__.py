"""Incremental ingestion and consolidation with Structured Streaming."""
