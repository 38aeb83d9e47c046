"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- A null text is treated as an empty string, and texts are never truncated.
- Rows with a null `doc_id` are excluded from reports and dropped by filters.
- Rows that share a `doc_id` pass or fail a filter together.
- Other columns are ignored by reports and passed through unchanged by filters, regardless of their names.
- Empty input produces an empty result.
"""
