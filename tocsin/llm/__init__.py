"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. It additionally requires ``tokenizers`` and ``xxhash``.
"""
