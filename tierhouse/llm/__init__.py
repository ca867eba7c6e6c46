"""Text corpus preparation for language-model training: ingestion, filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package. Its ``README.md`` describes the operators and how they scale.
"""
