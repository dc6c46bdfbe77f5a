"""Structured Streaming ingest of the trip topic into Bronze."""
