"""Preparation of language-model training data: cleaning, deduplication, token files and packing.

Nothing else in the library imports this package.
"""
