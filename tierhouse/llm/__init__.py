"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of a source folder. Nothing else in the library imports this package.
"""
