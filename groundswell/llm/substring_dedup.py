"""Substring deduplication: remove word sequences that occur in an earlier document.

Windows are shuffled into buckets as super-k-mers (see `minimisers`) and then sorted by their
words. Hashes are used only for partitioning, never to decide whether two windows are equal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import select_texts
from groundswell.llm.minimisers import (
    SuperKmerBlock,
    WindowConfig,
    build_block,
    map_buckets,
    find_repeated_spans,
)
from groundswell.llm.spans import SPANS_TYPE, MergedSpans, with_spans
from groundswell.llm.texts import (
    Texts,
    Words,
    extract_spans,
    counts_to_offsets,
    slice_batches,
)
from groundswell.llm.tie_sort import TieSort


def dedup_substrings(
    docs: DataFrame, window_words: int = 13, passes: int = 2
) -> DataFrame:
    """Remove every word of each window that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are ignored.
    Increasing `passes` reduces shuffle disk usage at the cost of more scans of the texts.

    Returns `doc_id`, `n_words`, `n_removed`, `spans` (removed word ranges, zero-based and
    end-exclusive) and `text` (the remaining words joined by single spaces). Null text is treated as
    empty, and a text shorter than a window keeps all its words. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """

    def mark_duplicates(block: SuperKmerBlock) -> None:
        order = _sort_windows(block, window_words)
        block.mark_repeats(order.items, order.is_first)

    texts = select_texts(docs)
    spans = find_repeated_spans(texts, _windows(window_words), mark_duplicates, passes)
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    deduplicated = with_spans(texts, spans).mapInArrow(_remove_words, schema)
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def count_repeated_windows(
    docs: DataFrame, window_words: int = 13, passes: int = 2
) -> DataFrame:
    """Return each `window` occurring at least twice, with its `occurrences` and `first_doc_id`."""
    window_config = _windows(window_words)

    def count_windows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not (block := build_block(rows, window_config)):
            return
        order = _sort_windows(block, window_words)
        group_starts = np.flatnonzero(order.is_first)
        occurrences = np.add.reduceat(block.copies(order.items), group_starts)
        repeated = np.flatnonzero(occurrences > 1)
        repeated = repeated[np.argsort(order.items[group_starts[repeated]])]
        starts = order.items[group_starts[repeated]]
        spans = block.units.byte_spans(starts, starts + window_words)
        columns = {
            "window": pa.array(extract_spans(block.units.data, *spans), pa.binary()),
            "occurrences": occurrences[repeated],
            "first_doc_id": np.minimum.reduceat(
                block.doc_ids(order.items), group_starts
            )[repeated],
        }
        yield pa.record_batch(columns)

    schema = "window binary, occurrences long, first_doc_id long"
    counts = map_buckets(
        select_texts(docs), window_config, count_windows, schema, passes
    )
    return counts.withColumn("window", F.col("window").cast("string"))


def _windows(length: int) -> WindowConfig:
    if length < 1:
        raise ValueError("a window needs at least one word")
    return WindowConfig(
        Words.of, length, gram=max(length // 3, 1), repeats_within_document=False
    )


def _sort_windows(block: SuperKmerBlock, length: int) -> TieSort:
    words = Texts(block.units.data, block.units.bounds).to_arrow()
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    order = TieSort(block.starts())
    for step in range(0, length, 2):
        first, second = (
            word_ids[pos:][order.tied] for pos in (step, min(step + 1, length - 1))
        )
        order.refine(first << 32 | second)
    return order


def _remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        spans = MergedSpans(batch["spans"], words.offsets)
        keep_mask = spans.is_kept()
        sizes = np.diff(words.bounds)
        data = words.data[np.repeat(keep_mask, sizes)]
        offsets = counts_to_offsets(sizes * keep_mask)[words.offsets]
        # Strip the trailing space from every text that still has words.
        has_words = np.diff(offsets) > 0
        deduplicated = Texts(
            np.delete(data, offsets[1:][has_words] - 1),
            offsets - counts_to_offsets(has_words),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": spans.removed(),
            "spans": spans.to_arrow(),
            "text": deduplicated.to_arrow(),
        }
        yield pa.record_batch(columns)
