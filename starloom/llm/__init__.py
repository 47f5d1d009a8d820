"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``.
Both are nullable, duplicate ids and rows are allowed, and extra columns may be present. An operator
that adds a column overwrites any existing column of that name and preserves all others.
"""
