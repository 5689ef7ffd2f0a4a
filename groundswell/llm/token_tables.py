"""Corpus-wide token counts and per-document sums of token values.

A token is any 64-bit key derived from text, such as a hashed word or a byte with its context.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.llm.texts import offsets_to_group_ids, slice_batches
from groundswell.operators.combining import rebatch_by_size

# Maximum number of tokens to broadcast. Each costs 8 bytes, plus 8 bytes per value.
HEAD_TOKENS = 1 << 20
_COMBINE_BYTES = 24 << 20

# Maps texts to a flat token array and the offsets at which each text's tokens start.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_tokens(texts: DataFrame, tokenize: Tokenizer, flag_col: str) -> DataFrame:
    """Count each `token` across all rows (`total`) and rows where `flag_col` is true (`marked`)."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, offsets = tokenize(batch["text"])
            is_marked = np.repeat(
                batch[flag_col].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            distinct, total = np.unique(tokens, return_counts=True)
            marked_tokens, counts = np.unique(tokens[is_marked], return_counts=True)
            marked = np.zeros_like(total)
            marked[np.searchsorted(distinct, marked_tokens)] = counts
            yield pa.record_batch({"token": distinct, "total": total, "marked": marked})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(count_per_batch(batches), _COMBINE_BYTES):
            groups = chunk.group_by("token", use_threads=False)
            sums = groups.aggregate([("total", "sum"), ("marked", "sum")])
            yield from sums.rename_columns(chunk.column_names).to_batches()

    partial = texts.select("text", flag_col).mapInArrow(
        count_partition, "token long, total long, marked long"
    )
    return partial.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("total", "marked"))
    )


def sum_over_tokens(
    texts: DataFrame,
    tokenize: Tokenizer,
    token_table: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each `doc_id`, return `n_tokens` and the sums of `value_cols` over its tokens.

    `token_table` may be any size, but must be materialized and have a row for every `token` in the
    texts, with its `total` count and `value_cols`. The most frequent tokens are broadcast for a
    map-side lookup. The rest use a shuffle join, which has no hot keys because each remaining token
    is less frequent than every broadcast token.
    """
    is_frequent = _is_frequent_token(token_table)
    head = token_table.where(is_frequent).select("token", *value_cols).toArrow()
    broadcast = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in head]
    )

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast.value[0])
        # A missing token gets index -1, which selects the appended zero.
        columns = {
            name: np.append(col, 0.0)
            for name, col in zip(value_cols, broadcast.value[1:])
        }
        for batch in slice_batches(batches):
            tokens, offsets = tokenize(batch["text"])
            ids, rows = batch["doc_id"].to_numpy(), offsets_to_group_ids(offsets)
            positions = index.get_indexer(tokens)
            sums = {
                name: np.bincount(rows, column[positions], len(ids)).astype(float)
                for name, column in columns.items()
            }
            # These rows pass through the join unchanged; the id is the join key only to avoid skew.
            yield pa.record_batch(
                {"doc_id": ids, "token": ids, "n_tokens": np.diff(offsets)} | sums
            )
            rare = np.flatnonzero(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": ids[rows[rare]],
                    "token": tokens[rare],
                    "n_tokens": np.zeros_like(rare),
                }
                | dict.fromkeys(value_cols, pa.nulls(len(rare), pa.float64()))
            )

    schema = "doc_id long, token long, n_tokens long" + "".join(
        f", {v} double" for v in value_cols
    )
    partial = texts.select("doc_id", "text").mapInArrow(look_up_tokens, schema)
    tail = token_table.where(~is_frequent).select(
        "token", F.struct(*value_cols).alias("rare")
    )
    sums = (F.sum(F.coalesce(name, f"rare.{name}")).alias(name) for name in value_cols)
    joined = partial.join(tail, "token", "left")
    return joined.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), *sums)


def _is_frequent_token(token_table: DataFrame) -> Column:
    """Build a predicate matching the most frequent tokens, at most `HEAD_TOKENS` of them."""
    bucket = F.floor(8 * F.log2("total"))
    capacity = HEAD_TOKENS
    for bucket_id, size in sorted(
        token_table.groupBy(bucket).count().collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            return bucket > bucket_id
    return F.lit(True)
