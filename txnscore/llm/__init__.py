"""Corpus preparation for language-model training: deduplication, filtering, search, sharding, packing."""
