"""Text corpus preparation for language model training: filtering, deduplication, formatting, search and packing.

Operators take and return DataFrames. Documents are rows with ``doc_id`` and ``text`` columns; ``queries`` applies each
operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
