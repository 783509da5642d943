"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where
documented. Unless a docstring says otherwise, all operators follow these conventions:

- Null text is treated as empty, and long text is never truncated.
- Reports return one row per input row, even for duplicate rows or null ids. Extra columns are ignored.
- Filters preserve all input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
