"""Preparing text for language-model training: labelling, filtering, deduplication, mixing and packing."""
