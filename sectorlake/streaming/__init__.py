"""Incremental ingestion of landed files and line deliveries with Structured Streaming."""
