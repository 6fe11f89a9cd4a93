"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

The operators take DataFrames with ``doc_id`` and ``text`` columns; ``queries`` applies each to a data directory.
"""
