"""Preparing text corpora for language-model training: counting, deduplicating, filtering, mixing and packing."""
