"""Text corpus preparation for language model training: extract, filter, deduplicate, score, pack.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they specify, so
other columns can have any name. Nothing else in the library depends on this subpackage.
"""
