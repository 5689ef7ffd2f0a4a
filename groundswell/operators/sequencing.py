"""Sequence checks that determine which chunks are ready for framing when delivery is unordered."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from groundswell.operators.skew import skew_aware_join

_CHUNK_KEYS = ["connection_id", "chunk_no"]


def summarize_chunks(chunks: DataFrame, framed_offsets: DataFrame) -> Row:
    """Return the latest arrival time, `newest_ms` (or None), and a contiguity flag, `unbroken`.

    `unbroken` is true if every connection's chunks continue from its start or its `last_framed`
    with no gaps or duplicates.
    """
    min_chunk_no = F.min("chunk_no")
    count = F.count("chunk_no")
    start_chunk_no = F.min(F.when(_is_first_chunk(), F.col("chunk_no")))
    has_expected_start = min_chunk_no.eqNullSafe(
        F.coalesce(F.try_add(F.max("last_framed"), F.lit(1)), start_chunk_no)
    )
    span_matches_count = F.try_subtract(F.max("chunk_no"), min_chunk_no).eqNullSafe(
        count - 1
    )
    is_contiguous = (count == 0) | has_expected_start & span_matches_count & (
        F.count_distinct("chunk_no") == count
    )
    return (
        chunks.unionByName(framed_offsets, allowMissingColumns=True)
        .groupBy("connection_id")
        .agg(
            F.max(F.unix_millis("arrived_at")).alias("newest_ms"),
            is_contiguous.alias("unbroken"),
        )
        .selectExpr("max(newest_ms) AS newest_ms", "bool_and(unbroken) AS unbroken")
        .first()
    )


def with_sequence_status(
    chunks: DataFrame, framed_offsets: DataFrame, is_overdue: Column
) -> DataFrame:
    """Deduplicate chunks and add their sequence status as the `turn` column.

    The status is 'missed' if the connection is already framed up to or past the chunk, 'waiting'
    if an earlier chunk has not arrived, and 'ready' otherwise. Sequence numbers may have permanent
    gaps, so a chunk matching `is_overdue` ends the wait for all earlier chunks.
    """
    is_missed = F.coalesce(F.col("chunk_no") <= F.col("last_framed"), F.lit(False))
    chunks_with_offsets = skew_aware_join(
        chunks.dropDuplicates(_CHUNK_KEYS),
        framed_offsets,
        ["connection_id"],
        "chunk_no",
        "left",
    )
    pending = chunks_with_offsets.filter(~is_missed).select(
        *_CHUNK_KEYS,
        "last_framed",
        _is_first_chunk().alias("is_start"),
        is_overdue.alias("is_overdue")
    )
    first_pending = F.min(F.struct("chunk_no", "is_start"))
    next_expected = F.try_add(F.max("last_framed"), F.lit(1))
    release_threshold = F.greatest(
        F.max(F.when(F.col("is_overdue"), F.col("chunk_no"))),
        F.coalesce(
            next_expected, F.when(first_pending.is_start, first_pending.chunk_no)
        ),
    )
    successors = pending.select("connection_id", F.try_add("chunk_no", F.lit(1))).toDF(
        *_CHUNK_KEYS
    )
    gaps = (
        pending.join(successors, _CHUNK_KEYS, "left_anti")
        .join(
            pending.groupBy("connection_id").agg(release_threshold.alias("released")),
            "connection_id",
        )
        .filter("released IS NULL OR chunk_no > released")
        .groupBy("connection_id")
        .agg(F.min("chunk_no").alias("after_gap"))
    )
    status = F.when(is_missed, "missed").when(
        F.col("chunk_no") >= F.col("after_gap"), "waiting"
    )
    chunks_with_gaps = skew_aware_join(
        chunks_with_offsets, gaps, ["connection_id"], "chunk_no", "left"
    )
    return chunks_with_gaps.select(
        *chunks.columns, status.otherwise("ready").alias("turn")
    )


def _is_first_chunk() -> Column:
    """Match chunk 0, or chunk 1 if it starts with `{` or `[`, as numbering may be 0- or 1-based."""
    has_json_start = F.substring("body", 1, 1).isin(F.lit(b"{"), F.lit(b"["))
    return (F.col("chunk_no") == 0) | (F.col("chunk_no") == 1) & has_json_start
