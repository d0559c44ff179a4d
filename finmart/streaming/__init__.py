"""Incremental ingestion and continuously maintained aggregates."""
