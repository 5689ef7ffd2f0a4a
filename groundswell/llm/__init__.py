"""Text corpus preparation for training: scoring, filtering, deduplication and mixing.

Every operator takes DataFrames and returns a DataFrame. All handle edge cases the same way:

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the row with the maximum text value.
- Null text is treated as an empty string. Texts are never truncated.
- An operator reads only its documented columns, so other columns may have any name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the directory set by `spark.checkpoint.dir`, so losing an
executor only requires rerunning its tasks.
"""
