"""Suffix array deduplication: remove long byte sequences that occur earlier in the corpus.

Two suffixes can only match if they share a prefix, in which case they also share its minimiser.
The corpus is therefore sharded by minimiser (see `minimisers`), and each shard gets its own suffix
array, built one bucket at a time (see `difference_cover`). Duplicates are adjacent in the suffix
array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundswell.llm.difference_cover import SuffixSorter
from groundswell.llm.documents import select_texts
from groundswell.llm.minimisers import SuperKmerBlock, WindowConfig, find_repeated_spans
from groundswell.llm.spans import SPANS_TYPE, MergedSpans, with_spans
from groundswell.llm.texts import Texts, counts_to_offsets, slice_batches


def dedup_by_suffix_array(
    docs: DataFrame, least_bytes: int = 100, passes: int = 2
) -> DataFrame:
    """Remove every byte of each substring of length `least_bytes` that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same document
    (the two may overlap). Substrings are matched against the original input and never cross
    document boundaries. Increasing `passes` reduces shuffle disk usage at the cost of more scans of
    the texts.

    Returns `doc_id`, `n_bytes`, `n_removed`, `spans` (removed UTF-8 byte ranges, zero-based and
    end-exclusive) and `kept`, which is binary because a span may split a multibyte character. Null
    text is treated as empty, and a text shorter than `least_bytes` is unchanged. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    if least_bytes < 8:
        raise ValueError("least_bytes must be 8 or more")

    def mark_duplicates(block: SuperKmerBlock) -> None:
        sorter = SuffixSorter(block.units.data)
        for suffixes in sorter.sorted_buckets(block.starts()):
            is_first = np.ones(len(suffixes), bool)
            is_first[1 + sorter.agreeing(suffixes[:-1], suffixes[1:], least_bytes)] = (
                False
            )
            block.mark_repeats(suffixes, is_first)

    texts = select_texts(docs)
    gram_size = min(least_bytes // 2, 24)
    window_config = WindowConfig(
        Texts.of, least_bytes, gram_size, repeats_within_document=True
    )
    spans = find_repeated_spans(texts, window_config, mark_duplicates, passes)
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return with_spans(texts, spans).mapInArrow(_remove_bytes, schema)


def _remove_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        spans = MergedSpans(batch["spans"], texts.offsets)
        deduplicated = Texts(
            texts.data[spans.is_kept()],
            texts.offsets - counts_to_offsets(spans.removed()),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "n_removed": spans.removed(),
            "spans": spans.to_arrow(),
            "kept": deduplicated.to_arrow(),
        }
        yield pa.record_batch(columns)
