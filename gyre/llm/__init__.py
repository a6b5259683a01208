"""Operators that prepare text for training language models.

Each module holds one operator and, at its end, the query that applies it to
a folder of landed tables. ``common`` and ``words`` hold what they share.
"""
