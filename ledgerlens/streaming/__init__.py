"""Incremental ingestion of raw event tables and current-state merges."""
