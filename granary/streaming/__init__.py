"""Streaming ingestion of arriving snapshot files."""
