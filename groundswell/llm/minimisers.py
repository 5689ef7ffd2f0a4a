"""Co-locate identical windows of a corpus without shuffling every window.

A window's minimiser is the minimum hash of the shorter n-grams inside it, so identical windows
share a minimiser, as do most adjacent windows. Each run of windows with the same minimiser is
packed into one string, a super-k-mer, and shuffled to that minimiser's bucket. This shuffles about
three times the text size, whereas individual windows would multiply it by the window length.

Two sources of bucket skew are handled. Duplicate passages are merged before the shuffle, and again
while reading its output. Hot minimisers, which a sample shows in many distinct passages, have their
windows partitioned by window hash instead. Neither optimisation affects the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.llm.documents import stored
from groundswell.llm.texts import (
    Texts,
    Words,
    extract_spans,
    expand_counts,
    hash_spans,
    mix64,
    slice_batches,
    run_starts,
)
from groundswell.operators.combining import rebatch_by_size

CHUNK_WINDOWS = 1 << 17
MERGE_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20
SAMPLE_SHARE = 1 / 64
# Bounds on the hot-minimiser threshold, which is the mean number of distinct super-k-mers per task.
CROWD_BOUNDS = (1 << 10, 1 << 17)
# Maximum number of hot minimisers to broadcast, at 8 bytes each.
MAX_HOT_MINIMISERS = 1 << 20

_PERIODIC_CUT = 64
# A null `packed` marks a span that is already known to duplicate an earlier one.
_SUPER_KMER_SCHEMA = (
    "bucket long, doc_id long, start int, end int, copies long, packed binary"
)


@dataclass(frozen=True)
class WindowConfig:
    """Settings that define a window and when it counts as a repeat."""

    units_of: Callable[[pa.Array], Texts | Words]
    length: int
    gram: int
    repeats_within_document: bool


class SuperKmerBlock:
    """Super-k-mers from complete buckets. Windows are identified by their start in `units`."""

    def __init__(self, rows: pa.Table, windows: WindowConfig):
        self.units = windows.units_of(rows["packed"].combine_chunks())
        self._windows, self._sizes = windows, np.diff(self.units.offsets)
        self._row_at = np.repeat(np.arange(len(rows), dtype=np.int32), self._sizes)
        self._doc_ids = rows["doc_id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._shifts = rows["start"].to_numpy() - self.units.offsets[:-1]
        self._doc_ranks = np.unique(self._doc_ids, return_inverse=True)[1]
        self._is_repeat = np.zeros(self.units.offsets[-1], bool)

    def starts(self) -> np.ndarray:
        rows, row_offsets = expand_counts(self._sizes - self._windows.length + 1)
        return self.units.offsets[rows] + row_offsets

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        return self._doc_ids[self._row_at[starts]]

    def copies(self, starts: np.ndarray) -> np.ndarray:
        """Return the number of corpus occurrences that each window represents."""
        return self._copies[self._row_at[starts]]

    def mark_repeats(self, starts: np.ndarray, is_group_start: np.ndarray) -> None:
        """Mark the windows after the earliest occurrence in each group of identical windows."""
        rows = self._row_at[starts]
        positions = self._doc_ranks[rows]
        if self._windows.repeats_within_document:
            positions = positions << 32 | starts + self._shifts[rows]
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        self._is_repeat[starts[positions > earliest[np.cumsum(is_group_start) - 1]]] = (
            True
        )

    def marked_spans(self) -> pa.RecordBatch:
        """Return the document spans covered by the marked windows."""
        starts = np.flatnonzero(self._is_repeat)
        rows = self._row_at[starts]
        run_offsets = run_starts(starts - np.arange(len(starts)) + rows)
        start = starts[run_offsets] + self._shifts[rows[run_offsets]]
        end = (
            start + np.diff(run_offsets, append=len(starts)) + self._windows.length - 1
        )
        spans = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        return pa.record_batch({"doc_id": self._doc_ids[rows[run_offsets]]} | spans)


def find_repeated_spans(
    texts: DataFrame,
    windows: WindowConfig,
    mark_fn: Callable[[SuperKmerBlock], None],
    passes: int,
) -> DataFrame:
    """Return the repeated spans (`doc_id`, `start`, `end`) found by `mark_fn`. They may overlap."""

    def find_spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        known_repeats = rows.select(["doc_id", "start", "end"]).filter(
            rows["packed"].is_null()
        )
        yield from known_repeats.to_batches()
        if block := build_block(rows, windows):
            mark_fn(block)
            yield block.marked_spans()

    return map_buckets(
        texts, windows, find_spans, "doc_id long, start int, end int", passes
    )


def build_block(rows: pa.Table, windows: WindowConfig) -> SuperKmerBlock | None:
    """Build a block of the rows to sort, skipping singleton buckets as their windows are unique."""
    sizes = np.diff(run_starts(rows["bucket"].to_numpy()), append=len(rows))
    may_repeat = np.repeat(sizes > 1, sizes) | (rows["copies"].to_numpy() > 1)
    rows = rows.filter(may_repeat & rows["packed"].is_valid().to_numpy())
    return SuperKmerBlock(rows, windows) if len(rows) else None


def map_buckets(
    texts: DataFrame,
    windows: WindowConfig,
    map_fn: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    passes: int,
) -> DataFrame:
    """Apply `map_fn` to all buckets, in batches of complete buckets.

    Each pass reads the texts and shuffles a subset of the buckets, so increasing `passes` reduces
    disk usage.
    """
    hot_minimisers = _broadcast_hot_minimisers(texts, windows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches, windows):
            yield from map_fn(rows)

    def run_pass(number: int) -> DataFrame:
        pack = partial(
            _pack_super_kmers,
            windows=windows,
            crowded=hot_minimisers,
            number=number,
            passes=passes,
        )
        partitioned = texts.mapInArrow(pack, _SUPER_KMER_SCHEMA).repartition("bucket")
        return stored(
            partitioned.sortWithinPartitions("bucket").mapInArrow(
                process_partition, schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


def _broadcast_hot_minimisers(texts: DataFrame, windows: WindowConfig) -> Broadcast:
    spark = texts.sparkSession
    empty_broadcast = spark.sparkContext.broadcast(np.empty(0, np.int64))
    pack = partial(
        _pack_super_kmers, windows=windows, crowded=empty_broadcast, number=0, passes=1
    )
    sample = (
        texts.sample(SAMPLE_SHARE, seed=0)
        .mapInArrow(pack, _SUPER_KMER_SCHEMA)
        .dropna(subset="packed")
    )
    estimated_distinct = F.count_distinct(F.xxhash64("packed")) / SAMPLE_SHARE
    sizes = stored(sample.groupBy("bucket").agg(estimated_distinct.alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    threshold = np.clip(
        total / int(spark.conf.get("spark.sql.shuffle.partitions")), *CROWD_BOUNDS
    )
    hot_buckets = (
        sizes.filter(F.col("size") > float(threshold))
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return spark.sparkContext.broadcast(
        np.sort(hot_buckets.toArrow()["bucket"].to_numpy())
    )


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch],
    windows: WindowConfig,
    crowded: Broadcast,
    number: int,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        units = windows.units_of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for chunk_start in range(
            0, units.offsets[-1] - windows.length + 1, CHUNK_WINDOWS
        ):
            runs = _find_minimiser_runs(units, chunk_start, windows)
            for buckets, starts, ends in _split_hot_runs(
                *runs, units, windows, crowded.value
            ):
                in_pass = mix64(buckets.view(np.uint64)) % passes == number
                yield _rows(
                    units, doc_ids, buckets[in_pass], starts[in_pass], ends[in_pass]
                )

    packed = (rows for batch in slice_batches(batches) for rows in pack_batch(batch))
    for table in rebatch_by_size(packed, MERGE_BYTES):
        yield from pa.concat_tables(_merge_duplicates(table, windows)).to_batches()


def _find_minimiser_runs(
    units: Texts | Words, chunk_start: int, windows: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return the minimiser, start and end of each run of windows starting in a chunk."""
    end = min(chunk_start + CHUNK_WINDOWS + windows.length - 1, units.offsets[-1])
    hashes = units.gram_hashes(chunk_start, end, windows.gram).view(np.int64)
    minimisers = _sliding_minimum(hashes, windows.length - windows.gram + 1)
    is_split = np.concatenate([[True], minimisers[1:] != minimisers[:-1]])
    # Windows that cross a text boundary get separate runs, which are dropped below.
    boundaries = (
        np.concatenate([units.offsets, units.offsets - windows.length + 1])
        - chunk_start
    )
    is_split[boundaries[(boundaries >= 0) & (boundaries < len(minimisers))]] = True
    # A run can extend past its minimiser, or contain duplicate windows, only if the minimiser
    # recurs. Splitting there keeps runs short and stops the bucket being skipped as a singleton.
    recurrences = (
        np.flatnonzero(
            (hashes[: len(minimisers) - 1] == minimisers[:-1]) & ~is_split[1:]
        )
        + 1
    )
    run_ids = np.searchsorted(np.flatnonzero(is_split), recurrences)
    is_split[recurrences[run_starts(run_ids + recurrences // _PERIODIC_CUT)]] = True
    splits = np.flatnonzero(is_split)
    starts = chunk_start + splits
    ends = chunk_start + np.append(splits[1:], len(minimisers)) + windows.length - 1
    is_within_text = (
        ends <= units.offsets[np.searchsorted(units.offsets, starts, "right")]
    )
    return (
        minimisers[splits[is_within_text]],
        starts[is_within_text],
        ends[is_within_text],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_hot_runs(
    buckets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    units: Texts | Words,
    windows: WindowConfig,
    crowded: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split the runs of hot minimisers into single windows, and yield other runs unchanged."""
    is_hot = np.searchsorted(crowded, buckets) < np.searchsorted(
        crowded, buckets, "right"
    )
    yield buckets[~is_hot], starts[~is_hot], ends[~is_hot]
    if is_hot.any():
        run_ids, offsets = expand_counts((ends - starts - windows.length + 1) * is_hot)
        window_spans = (
            starts[run_ids] + offsets,
            starts[run_ids] + offsets + windows.length,
        )
        yield hash_spans(units.data, *units.byte_spans(*window_spans)).view(
            np.int64
        ), *window_spans


def _rows(
    units: Texts | Words,
    doc_ids: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(units.offsets, starts, "right") - 1
    columns = {
        "bucket": buckets,
        "doc_id": doc_ids[text_indices],
        "start": (starts - units.offsets[text_indices]).astype(np.int32),
        "end": (ends - units.offsets[text_indices]).astype(np.int32),
        "copies": np.ones_like(buckets),
        "packed": pa.array(
            extract_spans(units.data, *units.byte_spans(starts, ends)), pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _merge_duplicates(
    rows: pa.Table, windows: WindowConfig
) -> tuple[pa.Table, pa.Table]:
    """Return the deduplicated super-k-mers and the spans of the duplicates merged into them."""
    codes = rows["packed"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids, starts, copies = (
        rows[name].to_numpy() for name in ("doc_id", "start", "copies")
    )
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    candidates = candidates[
        np.lexsort((starts[candidates], doc_ids[candidates], codes[candidates]))
    ]
    group_starts = run_starts(codes[candidates])
    earliest = np.repeat(
        candidates[group_starts], np.diff(group_starts, append=len(candidates))
    )
    is_duplicate = candidates != earliest
    if not windows.repeats_within_document:
        is_duplicate &= doc_ids[candidates] != doc_ids[earliest]
    duplicates = candidates[is_duplicate]
    copies = copies.copy()
    np.add.at(copies, earliest[is_duplicate], copies[duplicates])
    copies[duplicates] = 0
    rehashed_buckets = (
        mix64(doc_ids[duplicates].view(np.uint64)).view(np.int64)
    ) ^ starts[duplicates]
    overrides = {
        "bucket": rehashed_buckets,
        "packed": pa.nulls(len(duplicates), pa.binary()),
    }
    return _replace_columns(rows, {"copies": copies}).filter(
        copies > 0
    ), _replace_columns(rows.take(duplicates), overrides)


def _replace_columns(rows: pa.Table, columns: dict) -> pa.Table:
    return pa.table({name: columns.get(name, rows[name]) for name in rows.column_names})


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.Table]:
    """Rebatch sorted rows on bucket boundaries, deduplicating and buffering the trailing bucket."""
    pending = []
    for table in rebatch_by_size(batches, BLOCK_BYTES):
        is_known_repeat = table["packed"].is_null().to_numpy()
        rows = pa.concat_tables([*pending, table.filter(~is_known_repeat)])
        ready = [table.filter(is_known_repeat)]
        if len(rows):
            last_bucket_start = run_starts(rows["bucket"].to_numpy())[-1]
            partial_bucket, duplicates = _merge_duplicates(
                rows.slice(last_bucket_start), windows
            )
            pending = [partial_bucket]
            ready = [rows.slice(0, last_bucket_start), duplicates, *ready]
        yield pa.concat_tables(ready)
    yield from pending
