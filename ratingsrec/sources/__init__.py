"""Readers, validation and ingestion, writers and the current-reviews table."""
