"""Structured Streaming ingest of ad exports."""
