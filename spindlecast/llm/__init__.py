"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack.

Operators take documents as a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate input rows are each processed and each produce output. Null ids are passed through.
- Other columns are ignored, regardless of name. Filters return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
