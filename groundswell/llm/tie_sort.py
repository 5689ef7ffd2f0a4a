"""Incremental sorting by a long key, one part at a time, re-sorting only the tied items."""

import numpy as np


class TieSort:
    """Holds `items` in their current order. `is_first` marks the start of each group of ties."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self._is_edge = np.zeros(len(items) + 1, bool)
        self._is_edge[[0, -1]] = True
        self._keep_tied(np.arange(len(items)))

    @property
    def is_first(self) -> np.ndarray:
        return self._is_edge[:-1]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by `keys`, which has one value per item in `tied`."""
        splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~self._opens_group[1:])
        if not len(splits):
            return
        group_ids = np.cumsum(self._opens_group)
        is_split = np.zeros(group_ids[-1] + 1, bool)
        is_split[group_ids[splits]] = True
        to_sort = np.flatnonzero(is_split[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        # Sorting packed (group, rank) pairs is several times faster than `np.lexsort`.
        order = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        positions = self._slots[to_sort]
        keys = keys[order]
        self.items[positions] = self.tied[order]
        self._is_edge[positions[1:][keys[1:] != keys[:-1]]] = True
        self._keep_tied(self._slots)

    def pivots(self) -> np.ndarray:
        """For each item in `tied`, return the middle item of its group."""
        starts = np.flatnonzero(self._opens_group)
        sizes = np.diff(starts, append=len(self.tied))
        return np.repeat(self.tied[starts + sizes // 2], sizes)

    def _keep_tied(self, positions: np.ndarray) -> None:
        self._slots = positions[
            ~(self._is_edge[positions] & self._is_edge[positions + 1])
        ]
        self._opens_group = self._is_edge[self._slots]
        self.tied = self.items[self._slots]
