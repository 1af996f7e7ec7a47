"""Text preparation for language-model training: deduplication, filtering, mixing and formatting.

Nothing else in the library depends on this package. See README.md in this directory for usage.
"""
