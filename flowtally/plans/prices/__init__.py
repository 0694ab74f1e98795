"""Ingestion, validation and aggregation of daily share prices."""
