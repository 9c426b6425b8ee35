"""Structured Streaming ingest of sale messages into Bronze and the dead letter."""
