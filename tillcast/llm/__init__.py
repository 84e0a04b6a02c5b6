"""Text corpus preparation for training: deduplication, filtering, vector search and tokenisation.

All document operators follow these conventions, and each documents its own additional edge cases:

- Every input row is returned exactly once, with all its columns. Result columns are appended, replacing
  any input columns of the same name.
- Null text is treated as an empty string, and text is never truncated.
- Ids may have any orderable type, and may be null or non-unique. Repeated rows count as duplicates.
- An empty input produces an empty result with the usual schema.
"""
