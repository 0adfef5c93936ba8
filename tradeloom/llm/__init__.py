"""Corpus preparation for language-model training: scanning, filtering, deduplication, formatting and mixing.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Scans return one row per input row. Rows with a null or duplicate id are each evaluated on their own text.
- Other columns are never read, so they can't cause name collisions. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
