"""Utilities for removing byte or word spans from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each text's `spans` array, or null. Its size is bounded by the text's length in units."""
    by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(by_doc, "doc_id", "left")


class MergedSpans:
    """Spans for a batch of texts, with overlapping or adjacent spans merged."""

    def __init__(self, spans: pa.ListArray, offsets: np.ndarray):
        """`offsets` gives each text's start in the flattened batch, in units (bytes or words)."""
        counts = spans.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(spans)), counts)
        flat = spans.flatten()
        starts, ends = (
            flat.field(name).to_numpy() + offsets[rows] for name in ("start", "end")
        )
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_start = np.ones(len(rows), bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
        self._offsets = offsets
        self._rows = rows[is_start]
        self._starts = starts[is_start]
        self._ends = max_ends[np.roll(is_start, -1)]

    def removed(self) -> np.ndarray:
        """Return the number of units removed from each text."""
        lengths = self._ends - self._starts
        return np.bincount(self._rows, lengths, len(self._offsets) - 1).astype(np.int64)

    def is_kept(self) -> np.ndarray:
        """Return a boolean mask of the units not covered by any span."""
        boundaries = np.column_stack([self._starts, self._ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=self._offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def to_arrow(self) -> pa.ListArray:
        base = self._offsets[self._rows]
        fields = [
            (positions - base).astype(np.int32)
            for positions in (self._starts, self._ends)
        ]
        list_offsets = np.searchsorted(
            self._rows, np.arange(len(self._offsets))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
        )
