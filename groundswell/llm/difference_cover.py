"""Blockwise suffix sorting (Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting").

For any two positions, some offset below `PERIOD` shifts both to positions whose remainders are in
`COVER`. Once the suffixes at these sample positions are ranked, no comparison reads more than
`PERIOD` bytes, regardless of the common prefix length. The remaining suffixes can then be sorted
one bucket at a time, holding only the text, the sample and that bucket in memory.
"""

from collections.abc import Iterator

import numpy as np

from groundswell.llm.texts import read_uint64_windows
from groundswell.llm.tie_sort import TieSort

PERIOD = 64
# A minimum difference cover modulo 64: every remainder is the difference of two of these values.
COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
BUCKET_SUFFIXES = 1 << 15

_REMAINDERS = np.arange(PERIOD)
_REACHES_COVER = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, COVER)
_COMMON_STEP = (
    (_REACHES_COVER[:, None] & _REACHES_COVER).argmax(axis=2).astype(np.uint8)
)
_COVER_INDEX = np.searchsorted(COVER, _REMAINDERS)


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte string."""

    def __init__(self, data: np.ndarray):
        self._lanes = read_uint64_windows(data, beyond=3 * PERIOD)
        self._sample_ranks = self._rank_sample(periods=len(data) // PERIOD + 2)

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets of about `BUCKET_SUFFIXES`.

        Suffixes that share their first eight bytes are in the same bucket.
        """
        sample_stride = max(BUCKET_SUFFIXES // 64, 1)
        splitter_stride = BUCKET_SUFFIXES // sample_stride
        splitters = np.unique(
            np.sort(self._key(starts[::sample_stride]))[
                splitter_stride::splitter_stride
            ]
        )
        bucket_ids = np.searchsorted(splitters, self._key(starts), "right").astype(
            np.int32
        )
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := starts[bucket_ids == bucket_id]):
                yield self._sort(bucket)

    def agreeing(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Return indices of suffix pairs that share their first `length` bytes (at least 8)."""
        matching_idx = np.arange(len(a))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            is_equal = self._lanes[offset:][a] == self._lanes[offset:][b]
            if not is_equal.all():
                matching_idx = matching_idx[is_equal]
                a = a[is_equal]
                b = b[is_equal]
        return matching_idx

    def _key(self, starts: np.ndarray, offset: int = 0) -> np.ndarray:
        return self._lanes[offset:][starts].byteswap(inplace=True)

    def _by_first_period(self, starts: np.ndarray) -> TieSort:
        sorter = TieSort(starts)
        for offset in range(0, PERIOD, 8):
            sorter.refine(self._key(sorter.tied, offset))
        return sorter

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break ties with a quicksort on sample ranks."""
        sorter = self._by_first_period(starts)
        while len(sorter.tied):
            pivots = sorter.pivots()
            offset = _COMMON_STEP[sorter.tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            ranks, pivot_ranks = (
                self._sample_ranks[_to_sample_index(pos + offset)]
                for pos in (sorter.tied, pivots)
            )
            sorter.refine(np.sign(ranks - pivot_ranks))
        return sorter.items

    def _rank_sample(self, periods: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        This works because a sample position plus a multiple of `PERIOD` is also a sample position.
        """
        sorter = self._by_first_period(
            (PERIOD * np.arange(periods)[:, None] + COVER).ravel()
        )
        ranks = np.empty(len(sorter.items), np.int32)
        prefix_length = PERIOD
        while True:
            ranks[_to_sample_index(sorter.items)] = np.cumsum(sorter.is_first)
            if not len(sorter.tied):
                return ranks
            next_idx = _to_sample_index(sorter.tied + prefix_length)
            # Exhausted suffixes sort first, with shorter ones before longer ones.
            sorter.refine(
                np.where(
                    next_idx < len(ranks), ranks.take(next_idx, mode="clip"), -next_idx
                )
            )
            prefix_length *= 2


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)]
