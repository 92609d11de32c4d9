"""Operators that prepare text for language model training. Nothing else in the library depends on them.

They read documents from the ``doc_id`` and ``text`` columns. Reports return ``doc_id`` plus their own
columns, and filters preserve the input schema, so additional input columns cannot cause name collisions.
"""
