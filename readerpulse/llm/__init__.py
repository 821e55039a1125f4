"""Preparing text for language-model training: extraction, filters, scans,
near-duplicates, sharding, mixing and token encoding, as Spark jobs."""
