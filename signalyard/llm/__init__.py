"""Preparing text corpora for language-model training: cleaning, deduplication, tokens, packing."""
