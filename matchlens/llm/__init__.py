"""Operators for preparing text corpora: deduplication, scoring, packing and search."""
