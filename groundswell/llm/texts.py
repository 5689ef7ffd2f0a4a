"""Flat byte and word arrays for processing the texts of an Arrow batch within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target bytes of text that a task processes at once; a longer text produces a larger slice.
PIECE_BYTES = 1 << 19

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts indexed by byte: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> "Texts":
        """Build from a string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self) -> "Words":
        """Split on ASCII whitespace (space, and tab through carriage return)."""
        padded = np.insert(self.data, self.offsets[1:], _SPACE)
        is_whitespace = (padded == _SPACE) | (padded - np.uint8(0x09) <= 0x0D - 0x09)
        is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
        keep_mask = ~is_whitespace | is_word_end
        data = padded[keep_mask]
        spaces = np.flatnonzero(is_whitespace[keep_mask])
        data[spaces] = _SPACE
        text_starts = self.offsets + np.arange(len(self.offsets))
        offsets = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        return Words(data, offsets, np.concatenate([[0], spaces + 1]))

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def gram_hashes(self, start: int, end: int, size: int) -> np.ndarray:
        """Hash every n-gram of `size` bytes between `start` and `end`."""
        packed = (
            read_uint64_windows(self.data[start:end]) & _LOW_BYTE_MASKS[min(size, 8)]
        )
        packed ^= packed >> np.uint64(29)
        offsets = [*range(0, size - 8, 8), max(size - 8, 0)]
        return _polynomial_hash(packed, offsets, end - start - size + 1)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of texts indexed by word: text `i` spans words `offsets[i]:offsets[i + 1]`.

    Word `j` is `data[bounds[j]:bounds[j + 1]]`, including one trailing space.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> "Words":
        return Texts.of(column).words()

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte ranges in `data`, excluding the trailing space."""
        return self.bounds[starts], self.bounds[ends] - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.bounds[:-1], self.bounds[1:] - 1)

    def gram_hashes(self, start: int, end: int, size: int) -> np.ndarray:
        """Hash every n-gram of `size` words between `start` and `end`."""
        hashes = hash_spans(
            self.data, self.bounds[start:end], self.bounds[start + 1 : end + 1] - 1
        )
        return _polynomial_hash(hashes, range(size), end - start - size + 1)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and byte span of every shingle of `size` words.

        A shorter text with at least one word produces a single shingle of all its words.
        """
        counts = np.diff(self.offsets)
        rows, positions = expand_counts(np.maximum(counts - size + 1, counts > 0))
        starts = self.offsets[rows] + positions
        return rows, *self.byte_spans(
            starts, np.minimum(starts + size, self.offsets[rows + 1])
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `PIECE_BYTES` of data in `column`, never splitting a text."""
    for batch in filter(len, batches):
        starts = Texts.of(batch[column]).offsets[:-1]
        for start, end in pairwise([*run_starts(starts // PIECE_BYTES), len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs `(i, j)` with `0 <= j < counts[i]`, in order."""
    offsets = counts_to_offsets(counts)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(len(group_ids)) - offsets[group_ids]


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end.

    Positions range from 0 to `len(data) + beyond`, inclusive.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the bytes of each span. Spans must be in ascending order."""
    if not len(starts):
        return []
    raw = data[starts[0] : ends[-1]].tobytes()
    return [
        raw[a:b]
        for a, b in zip((starts - starts[0]).tolist(), (ends - starts[0]).tolist())
    ]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span to 64 bits. Spans must be non-empty and in ascending order."""
    if not len(starts):
        return np.empty(0, np.uint64)
    packed = read_uint64_windows(data[starts[0] : ends[-1]])
    positions = starts - starts[0]
    lengths = ends - starts

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (packed[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_block(positions, lengths)
    spans, block_indices = expand_counts((lengths - 1) >> 3)
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes, spans, hash_block(positions[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _polynomial_hash(
    values: np.ndarray, offsets: Iterable[int], count: int
) -> np.ndarray:
    """Compute a polynomial hash of the values at `offsets` from each of `count` positions."""
    hashes = np.zeros(max(count, 0), np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
