"""Preparing text for training language models: cleaning, deduplicating, counting and packing.

A *documents* table has the columns ``doc_id`` and ``text`` and may have any others. Operators that
add columns keep every row and replace input columns of the same name. Nothing else in creektally
depends on this package.
"""
