"""Operators for preparing language-model training data: search, cleaning, dedup and packing.

Nothing outside this subpackage imports it.
"""
