"""Prepare a text corpus for training: deduplication, PII detection, classification, mixing and packing.

Unless documented otherwise, each operator preserves all input rows and columns and appends its output columns.
All operators handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- An input column with the same name as an output column is overwritten. No other name collisions can occur.
- Duplicate rows are treated as one document and all receive the same result. The exceptions are mixing and packing,
  which count words and tokens and process each row independently.
- Rows with a null id cannot be referenced. They are excluded from comparisons and never flagged as duplicates.

Intermediate results are checkpointed under `spark.checkpoint.dir`, so losing an executor reruns only its active tasks.
"""
