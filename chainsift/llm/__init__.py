"""Text corpus preparation for LLM training: filtering, deduplication, privacy, tokenization and search.

Document operators read two columns, an integer `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and rows with a null ID are dropped;
- other columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema;
- documents are processed in full regardless of length, so each task needs enough memory for its longest one.
"""
