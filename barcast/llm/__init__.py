"""Text preprocessing for language-model training: filtering, deduplication, tokenization, storage.

Document operators read two columns, `doc_id` and `text`, and follow these conventions:

* Null text is treated as an empty string. Texts are never truncated, and task memory scales with
  the longest text rather than the partition size.
* Reporting operators return `doc_id` plus their own output columns and ignore all others.
  Operators that filter or rewrite return exactly the input columns, regardless of their names.
* Null and duplicate IDs are allowed; each operator documents how it handles them.
* Empty input produces an empty result with the usual schema.
"""
