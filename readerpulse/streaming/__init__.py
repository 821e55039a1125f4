"""Structured Streaming loaders and live aggregates over arriving hits."""
