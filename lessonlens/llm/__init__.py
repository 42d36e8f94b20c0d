"""Preparing documents for language-model training: filtering, deduplication, mixing, packing and sharding."""
