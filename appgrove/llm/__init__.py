"""Operators for preparing text corpora: tokenizing, packing, archives, duplicates and quality.

Nothing else in the library imports this subpackage.
"""
