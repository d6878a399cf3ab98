"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and sharding.

README.md in this folder describes the operators. Nothing else in the library depends on this package.
"""
