"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Prebuilt jobs
are in :mod:`stillwatch.llm.jobs`. Nothing else in the library depends on this package.
"""
