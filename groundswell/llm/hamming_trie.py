"""Hamming-distance similarity join over binary tries of 64-bit fingerprints.

Nodes are traversed in pairs. The Hamming distance between their prefixes accumulates with depth,
and a pair is pruned along with its subtrees as soon as it exceeds the budget. A pair is also pruned
once all its leaves are connected, which avoids enumerating every pair in a dense cluster.
"""

import numpy as np

from groundswell.operators.components import union_components

# Maximum number of node pairs expanded per batch; the remaining pairs stay on a stack.
FRONTIER = 1 << 17


class BinaryTries:
    """Path-compressed tries over sorted runs of fingerprints. Node `i` is the root of run `i`.

    Each node covers a range of fingerprints, and its path is their common bit prefix.
    """

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray):
        self._size = len(fingerprints)
        levels, n_nodes = [], 0
        first, last = offsets[:-1], offsets[1:] - 1
        while len(first):
            suffix_mask = _smear_bits_right(fingerprints[first] ^ fingerprints[last])
            branches = np.flatnonzero(suffix_mask)
            n_nodes += len(first)
            zero_child = np.full(len(first), -1)
            zero_child[branches] = n_nodes + 2 * np.arange(len(branches))
            levels.append((first, last, ~suffix_mask, zero_child))
            first, last = first[branches], last[branches]
            splits = _bisect_ranges(
                fingerprints,
                first,
                last,
                fingerprints[first] | suffix_mask[branches] >> np.uint64(1),
            )
            first = _interleave(first, splits)
            last = _interleave(splits - 1, last)
        self._first, self._last, self._mask, self._child = map(
            np.concatenate, zip(*levels)
        )
        self._path = fingerprints[self._first]

    def connect(self, a: np.ndarray, b: np.ndarray, budget: int) -> np.ndarray:
        """Connect leaves within Hamming distance `budget` for each pair of roots in `a` and `b`.

        A root may be paired with itself. Returns, for each fingerprint index, the smallest index
        in its connected component.
        """
        components = np.arange(self._size)
        run_ids = components.copy()
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            diff_bits = (self._path[a] ^ self._path[b]) & self._mask[a] & self._mask[b]
            within_budget = np.bitwise_count(diff_bits) <= budget
            a, b = a[within_budget], b[within_budget]
            is_leaf_pair = (self._child[a] < 0) & (self._child[b] < 0) & (a != b)
            if is_leaf_pair.any():
                components = union_components(
                    components,
                    self._first[a[is_leaf_pair]],
                    self._first[b[is_leaf_pair]],
                )
                run_ids = np.cumsum(np.diff(components, prepend=0) != 0)
            spans_components = (
                (components[self._first[a]] != components[self._first[b]])
                | (run_ids[self._first[a]] != run_ids[self._last[a]])
                | (run_ids[self._first[b]] != run_ids[self._last[b]])
            )
            a, b = self._descend(a[spans_components], b[spans_components])
            for start in range(0, len(a), FRONTIER):
                stack.append((a[start : start + FRONTIER], b[start : start + FRONTIER]))
        return components

    def _descend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the node with the shorter prefix in each pair. A self-pair yields three pairs."""
        is_shorter = self._mask[a] <= self._mask[b]
        child = self._child[np.where(is_shorter, a, b)]
        other = np.where(is_shorter, b, a)
        is_self_pair = (child >= 0) & (a == b)
        is_cross_pair = (child >= 0) & (a != b)
        self_child = child[is_self_pair]
        child = child[is_cross_pair]
        other = other[is_cross_pair]
        return (
            np.concatenate([child, child + 1, self_child, self_child, self_child + 1]),
            np.concatenate([other, other, self_child + 1, self_child, self_child + 1]),
        )


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit of each value."""
    for power in range(6):
        values = values | values >> np.uint64(1 << power)
    return values


def _bisect_ranges(
    fingerprints: np.ndarray, low: np.ndarray, high: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Binary search each range for the index of the first fingerprint above its limit.

    Requires `fingerprints[low] <= limits < fingerprints[high]`.
    """
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_above = fingerprints[middle] > limits
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return high


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
