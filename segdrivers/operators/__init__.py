"""Reusable DataFrame operators: segments, dictionaries, fits, metrics, ranking."""
