"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- A null id is treated as a regular id, and every row is processed, including duplicates.
- Empty input returns an empty result with the usual schema.
- Operators that return documents preserve all other columns, regardless of name. A column added by
  the operator overwrites any existing column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
