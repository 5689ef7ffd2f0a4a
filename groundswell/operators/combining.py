"""Map-side aggregation for streaming queries in which a `groupBy` would be stateful."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

STRETCH_BYTES = 64 << 20
# Aggregating a chunk uses several times its size in memory, in every worker on an executor.
COMBINE_BYTES = 8 << 20
GROUPS_PER_TASK = 16


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int | None = None
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about `target_bytes`, to process one at a time."""
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += batch.nbytes
        if size >= (target_bytes or STRETCH_BYTES):
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pre_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Aggregate each chunk of a partition to one row per key, without a shuffle.

    `totals` maps columns to 'sum', 'min' or 'max'; the others come from the first row by `order`.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, COMBINE_BYTES):
            yield from reduce_by_key(chunk, keys, order, totals).to_batches()

    return rows.mapInArrow(combine, rows.schema.toNullable())


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in each trigger, pre-aggregating hot keys before the shuffle.

    Streaming DataFrames support grouping but not sorting. Keys are therefore hashed into many
    groups per task, and each task holds the first rows of only one group in memory at a time.
    """

    def select_first_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_rows = []
        for chunk in rebatch_by_size(batch.drop_columns("_group") for batch in batches):
            first_rows = [
                reduce_by_key(pa.concat_tables([*first_rows, chunk]), keys, order, {})
            ]
        # Timestamps arrive in the session time zone but must be returned in UTC.
        yield from first_rows[0].cast(arrow_schema).to_batches()

    num_groups = GROUPS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism
    candidates = pre_aggregate(rows, keys, order, {})
    arrow_schema = to_arrow_schema(candidates.schema)
    grouped = candidates.withColumn(
        "_group", F.pmod(F.xxhash64(*keys), F.lit(num_groups))
    )
    return grouped.groupBy("_group").applyInArrow(select_first_rows, candidates.schema)


def reduce_by_key(
    table: pa.Table,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> pa.Table:
    """Aggregate an Arrow table to one row per key, as described in `pre_aggregate`."""
    sort_indices = pc.sort_indices(table, [(name, "ascending") for name in order])
    ranks = np.empty(len(table), np.int64)
    ranks[sort_indices.to_numpy()] = np.arange(len(table))
    groups = table.append_column("_rank", [ranks]).group_by(
        list(keys), use_threads=False
    )
    aggregated = groups.aggregate([("_rank", "min"), *totals.items()])
    first_rows = table.take(sort_indices.take(aggregated["_rank_min"]))
    return pa.table(
        {
            name: (
                aggregated[f"{name}_{totals[name]}"]
                if name in totals
                else first_rows[name]
            )
            for name in table.column_names
        }
    )
