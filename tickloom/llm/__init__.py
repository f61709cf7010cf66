"""Operators that turn a raw text corpus into training data for language models.

They read documents from a DataFrame with an integer ``doc_id`` column and a ``text`` column. The
rest of the library does not depend on this package.
"""
