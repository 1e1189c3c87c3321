"""Preparing text corpora for language-model training: deduplication, quality,
secrets, mixing, sharding, web archives and token files."""
