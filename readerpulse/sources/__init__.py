"""Declared input schemas, readers, ingest loaders and table sinks."""
