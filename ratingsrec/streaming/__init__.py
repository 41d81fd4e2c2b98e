"""Structured Streaming jobs: ingestion, upserts, relevant sets and scoring of arriving reviews."""
