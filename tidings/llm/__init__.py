"""Operators that prepare a document corpus for language model training.

Nothing else in the library depends on this package. See README.md in this directory for an overview.
"""
