"""Corpus preparation for language models: dedup, scoring, filtering, mixing, packing."""
