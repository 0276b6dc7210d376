"""Training data preparation for language models: extraction, filtering, deduplication and mixing.

Nothing else in postgrove imports this package. Its operators share three conventions: null text is
treated as an empty string, text is never truncated, and output columns overwrite input columns of
the same name.
"""
