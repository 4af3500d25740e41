"""LLM training data preparation: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct
  documents, in an arbitrary but deterministic order.
- Rows with the same id and text count as one document, and each gets that document's result.
- Empty input produces an empty result.
- Other columns never affect the result. When they are passed through, a result column overwrites
  any input column of the same name.
"""
