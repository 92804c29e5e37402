"""Text and embedding preprocessing for language model training.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have ``doc_id`` and ``text``; embeddings have ``vec_id`` and ``embedding``.
- An operator either adds columns, overwriting any of the same name, or returns a DataFrame with
  its own schema. Extra input columns never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
