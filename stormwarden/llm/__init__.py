"""Operators that turn a raw text corpus into training data for language models.

They accept any DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string. Rows with a null id cannot be reported on and are dropped.
- An id identifies one text. Rows with the same id are treated as duplicates and get the same result.
- Other columns are never read, so they can have any name.
- Empty input produces empty output with the usual schema.
"""
