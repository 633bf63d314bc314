"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, packing and output.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows the same rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Rows with a duplicate ``doc_id`` each get a result. None of them is considered earlier than another.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
