"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise, it handles edge cases as follows:

- Null text is treated as empty, and long texts are never truncated.
- Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Rows that share a ``doc_id`` are treated as repeated deliveries of one document. They do not
  count as duplicates of each other, and each gets that document's result. If their texts differ,
  per-document operators such as toxicity evaluate each row independently, while operators that
  compare documents use the text with the lowest hash to represent the id and ignore the rest.
- Reports read only those two columns, so other column names do not matter. The ``drop_``
  functions return the retained rows with all columns unchanged.
- Empty input produces an empty result with the usual schema.
"""
