"""Structured Streaming queries that incrementally update a store's tables."""
