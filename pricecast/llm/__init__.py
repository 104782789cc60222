"""Corpus preparation for language models: deduplication, filtering, extraction, tokenizing and packing on Spark."""
