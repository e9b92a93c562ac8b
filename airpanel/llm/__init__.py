"""Operators that prepare text corpora for language-model training: deduplication, filters, counts, mixing and packing."""
