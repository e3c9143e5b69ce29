"""Corpus preparation for language-model training: filters, near-duplicates, token files, packing."""
