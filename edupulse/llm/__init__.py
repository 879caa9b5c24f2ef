"""Operators for preparing text corpora: deduplication, filtering, formatting, scoring, search and mixing."""
