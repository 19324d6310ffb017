"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Most operators append their results as new
columns. Nothing else in the library depends on this package.
"""
