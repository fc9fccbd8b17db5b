"""Preparing text corpora for language-model training: filtering, deduplication, scoring and packing."""
