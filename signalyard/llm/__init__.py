"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Operators read only their documented columns. Scoring and classification operators return a narrow table, while
filters preserve the input schema. Nothing else in the library depends on this package.
"""
