"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to whole stored
tables. Nothing else in the package imports this subpackage.
"""
