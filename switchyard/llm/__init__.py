"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the standard tables. ``words`` and ``tables`` are shared helpers.
"""
