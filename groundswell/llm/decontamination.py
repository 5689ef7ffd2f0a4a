"""Detect documents that contain exact or approximate matches of benchmark passages."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import stored, select_texts
from groundswell.llm.qgram_filter import PassageIndex
from groundswell.llm.texts import slice_batches, run_starts
from groundswell.operators.skew import skew_aware_join

# Target passage count per broadcast block of items. Each block requires one scan of the corpus.
BLOCK_PASSAGES = 1 << 20
_MERGE_THRESHOLD = 64


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage is any substring of an item with at least `passage_chars` characters; a shorter item
    is a single passage. A passage matches if its edit distance to a substring of the document is at
    most `error_rate` times its length, after normalising case and whitespace. Items shorter than
    `least_chars` are skipped, because they would match unrelated text by chance.
    """

    passage_chars: int = 50
    error_rate: float = 0.1
    least_chars: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_rate < 0.5 and 1 <= self.least_chars <= self.passage_chars
        ):
            raise ValueError(
                "need 0 <= error_rate < 0.5 and 1 <= least_chars <= passage_chars"
            )


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Flag whether each document contains a passage from `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated` and `leaks`, an array of matched items sorted by `item_id`.
    Each entry has `edits`, the edit distance of the item's best passage, and `coverage`, the
    fraction of start offsets at which a passage shorter than twice the minimum length matches.

    Null text is treated as empty and matches nothing. Items with identical text are all listed.
    Rows with the same `item_id` are aggregated, and those with a null id count as one item.
    Documents with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    items = stored(_normalise_items(benchmark, rule))
    num_rows, num_passages = items.agg(
        F.count("*"), F.zeroifnull(F.sum("passages"))
    ).first()
    num_blocks = max(
        min(
            math.ceil((num_passages + num_rows * rule.passage_chars) / BLOCK_PASSAGES),
            num_rows,
        ),
        1,
    )
    block_id = F.pmod("text_id", F.lit(num_blocks))
    block_matches = (
        _match_passages(texts, items.filter(block_id == i), rule)
        for i in range(num_blocks)
    )
    matches = reduce(DataFrame.union, map(stored, block_matches))
    passage_counts = items.groupBy(F.col("item_id").alias("sized")).agg(
        F.sum("passages").alias("count")
    )
    items_with_counts = items.join(
        passage_counts, F.col("item_id").eqNullSafe(F.col("sized"))
    )
    item_matches = skew_aware_join(
        matches,
        items_with_counts.select("text_id", "item_id", "count"),
        ["text_id"],
        "doc_id",
    )
    leaks = item_matches.groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"),
        (F.sum("matched") / F.max("count")).alias("coverage"),
    )
    leaks_array = F.sort_array(
        F.collect_list(F.struct("item_id", "edits", "coverage"))
    ).alias("leaks")
    return texts.join(
        leaks.groupBy("doc_id").agg(leaks_array), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def _normalise_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each item's distinct normalised texts, with a `text_id` and a `passages` count."""

    @F.arrow_udf("string")
    def normalise_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalise(value or "") for value in texts.to_pylist()], pa.string()
        )

    text = normalise_udf(F.make_valid_utf8(F.col("text").cast("string")))
    items = benchmark.select("item_id", text.alias("text")).distinct()
    num_passages = F.greatest(F.length("text") - rule.passage_chars + 1, F.lit(1))
    return items.filter(F.length("text") >= rule.least_chars).withColumns(
        {"text_id": F.xxhash64("text"), "passages": num_passages}
    )


def _match_passages(texts: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the `matched` passage count and minimum `edits` per `doc_id` and `text_id`."""
    block = items.select("text_id", "text").distinct().toArrow()
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = broadcast_block.value["text_id"].to_numpy()
        index = PassageIndex(
            broadcast_block.value["text"].to_pylist(),
            rule.error_rate,
            rule.passage_chars,
        )
        for batch in slice_batches(batches):
            match_arrays = [np.empty((3, 0), np.int64)]
            for match in index.matches(list(map(normalise, batch["text"].to_pylist()))):
                match_arrays.append(np.array(match))
                if len(match_arrays) > _MERGE_THRESHOLD:
                    match_arrays = [_keep_best_matches(match_arrays)]
            doc_idx, passages, edits = _keep_best_matches(match_arrays)
            item_idx = index.items_of(passages)
            group_starts = run_starts(doc_idx << 32 | item_idx)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx[group_starts]),
                    "text_id": text_ids[item_idx[group_starts]],
                    "edits": np.minimum.reduceat(edits, group_starts).astype(np.int32),
                    "matched": np.diff(group_starts, append=len(doc_idx)),
                }
            )

    texts_to_scan = texts.filter(F.lit(len(block) > 0))
    return texts_to_scan.mapInArrow(
        search_partition, "doc_id long, text_id long, edits int, matched long"
    )


def _keep_best_matches(match_arrays: list[np.ndarray]) -> np.ndarray:
    """Sort (text, passage, edits) matches and keep the one with the fewest edits for each pair."""
    matches = np.hstack(match_arrays)
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, run_starts(matches[0] << 32 | matches[1])]
