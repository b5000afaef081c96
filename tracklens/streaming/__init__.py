"""Structured Streaming jobs over arriving export shards and product events."""
