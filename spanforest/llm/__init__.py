"""Operators for preparing text corpora: deduplication, packing, tokens, language, search."""
