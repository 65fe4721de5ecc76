"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface. ``jobs`` applies the operators to the
landed tables and shapes their results. Nothing outside this package imports it.
"""
