"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, tokenization and sharding.

Nothing else in the library imports this package. Its operators follow these conventions:

- A document is a row with a ``text`` column and, for operators that compare rows, an integer ``doc_id``.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Operators that add columns return one row per input row, so duplicates are preserved and empty input produces
  empty output. Other columns are passed through, limited to those in ``keep`` if given. An input column with the
  same name as an added column (case-insensitive) is replaced.
"""
