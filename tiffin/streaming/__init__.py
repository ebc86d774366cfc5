"""Continuous ingestion of uploaded feed files with Structured Streaming."""
