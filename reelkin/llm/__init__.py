"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id`` and ``text`` and treat null text as an empty string. An operator
that adds columns replaces input columns of the same names and passes all others through.
Nothing else in the library depends on this package.
"""
