"""Continuous ingestion of landing transaction files."""
