"""Operators for preparing text corpora: deduplication, filtering, tokenising and packing."""
