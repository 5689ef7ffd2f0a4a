"""Find passages from any position of an item in long texts, within a maximum edit distance.

By the q-gram lemma, a passage of m characters that matches with e edits shares at least
`m + 1 - q * (e + 1)` of its q-grams with the text, on at most `e + 1` adjacent diagonals.
Shared q-grams are counted across whole items, in bands of diagonals that overlap by half, and only
passages that reach this threshold in a band are aligned (Rasmussen, Stoye and Myers, "Efficient
q-Gram Filters for Finding All ε-Matches").

Any match of twice the minimum length has a half that also matches, so longer passages do not need
to be aligned.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from groundswell.llm.texts import Texts, expand_counts, counts_to_offsets, run_starts

MAX_QGRAM_LENGTH = 12
CHUNK_CHARS = 1 << 17
# A text range with more q-gram hits than this is split in half and searched recursively.
MOST_HITS = 1 << 21
BANDS_AT_A_TIME = 1 << 12

# q is chosen so that edits affect at most this fraction of a passage; the rest is unlikely to match
# by chance.
_MAX_EDITED_QGRAM_RATIO = 0.85
# Delimits texts. It never occurs inside one, because their whitespace has been normalised.
_SEPARATOR = "\n"


class PassageIndex:
    """Index of item passages for matching with up to `error_rate` edits per passage character.

    A passage starts at every item position with at least `passage_chars` characters remaining, and
    can match at that length or longer. A shorter item is a single passage, as is every item when
    `passage_chars` is not set. Passage ids are sequential across all items.
    """

    def __init__(
        self, items: Sequence[str], error_rate: float, passage_chars: int | None = None
    ):
        self._lengths = np.array([len(item) for item in items])
        self._chars, self._offsets = _code_points("".join(items)), counts_to_offsets(
            self._lengths
        )
        max_item_length = int(self._lengths.max())
        min_length = min(passage_chars or max_item_length, max_item_length)
        self._longest = min(2 * min_length - 1, max_item_length)
        self._budgets = np.floor(
            np.arange(self._longest + 1) * error_rate + 1e-9
        ).astype(np.int64)
        # Keep only the shortest length per edit budget, as it matches whenever a longer one does.
        _, length_offsets = np.unique(self._budgets[min_length:], return_index=True)
        self._sizes = np.minimum(min_length + length_offsets[:, None], self._lengths)
        self._first_passages = counts_to_offsets(self._lengths - self._sizes[0] + 1)
        n_segments = self._budgets[self._sizes] + 1
        gram_sizes = (
            (self._sizes * _MAX_EDITED_QGRAM_RATIO // n_segments)
            .min(axis=0)
            .astype(np.int64)
        )
        gram_sizes = gram_sizes.clip(1, MAX_QGRAM_LENGTH)
        self._least_shared = self._sizes + 1 - gram_sizes * n_segments
        # The stride between bands, in diagonals. Each band is twice this wide.
        self._half_band = max(int(self._budgets[-1]), 1)
        self._reach = self._longest + self._half_band
        # Each item gets its own half bands, separated from the next item's by an empty one.
        n_half_bands = (
            CHUNK_CHARS + self._reach + self._lengths
        ) // self._half_band + 2
        self._first_halves = counts_to_offsets(n_half_bands)
        self._origins = self._first_halves[:-1] * self._half_band + self._lengths
        self._row_bits = (max_item_length + self._longest).bit_length()
        self._tables = [
            _GramTable(
                self._chars,
                self._offsets,
                np.flatnonzero(gram_sizes == q),
                self._origins,
                int(q),
                int(self._least_shared[:, gram_sizes == q].min()),
            )
            for q in np.unique(gram_sizes)
        ]

    def items_of(self, passages: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_passages, passages, "right") - 1

    def matches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text indices, passage ids and edit counts.

        A (text, passage) pair may appear more than once; its minimum edit count is always included.
        """
        # Pad enough that no band, including its margin, spans two texts or runs out of bounds.
        padding = _SEPARATOR * (self._longest + 3 * self._half_band)
        chars = _code_points(padding.join(["", *texts, ""]))
        starts = counts_to_offsets([len(text) + len(padding) for text in texts]) + len(
            padding
        )
        for table in self._tables:
            for chunk_start in range(0, len(chars), CHUNK_CHARS):
                end = min(chunk_start + CHUNK_CHARS, len(chars))
                for items, rows, diagonals in self._candidates(
                    table, chars, chunk_start, end
                ):
                    is_match, edits, ends = self._align(chars, items, rows, diagonals)
                    passages = self._first_passages[items[is_match]] + rows[is_match]
                    yield np.searchsorted(starts, ends) - 1, passages, edits

    def _candidates(
        self, table: "_GramTable", chars: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item, start row and first band diagonal of each candidate in a text range."""
        positions, entry_starts, counts = table.look_up(
            chars[start : end + self._reach]
        )
        if counts.sum() > MOST_HITS and end - start > self._reach:
            yield from self._candidates(table, chars, start, (start + end) // 2)
            yield from self._candidates(table, chars, (start + end) // 2, end)
            return
        diagonals, rows = table.hits(positions, entry_starts, counts)
        hits = np.sort(diagonals // self._half_band << self._row_bits | rows)
        half_bands = hits >> self._row_bits
        lookahead = table.least_shared - 1
        band_starts = half_bands[: max(len(half_bands) - lookahead, 0)]
        dense_bands = band_starts[half_bands[lookahead:] - band_starts <= 1]
        dense_bands = dense_bands[run_starts(dense_bands)]
        for band_offset in range(0, len(dense_bands), BANDS_AT_A_TIME):
            candidates = self._dense_passages(
                hits, dense_bands[band_offset : band_offset + BANDS_AT_A_TIME], table.q
            )
            for batch_start in range(0, candidates.shape[1], BANDS_AT_A_TIME):
                items, rows, diagonals = candidates[
                    :, batch_start : batch_start + BANDS_AT_A_TIME
                ]
                yield items, rows, start + diagonals

    def _dense_passages(
        self, hits: np.ndarray, bands: np.ndarray, q: int
    ) -> np.ndarray:
        """Return the item, start row and first diagonal of passages with enough hits in `bands`."""
        bits = self._row_bits
        mask = (1 << self._row_bits) - 1
        items = np.searchsorted(self._first_halves, bands, "right") - 1
        hit_starts, hit_ends = np.searchsorted(
            hits, [bands << bits, (bands + 2) << bits]
        )
        band_indices, hit_offsets = expand_counts(hit_ends - hit_starts)
        cells = np.sort(
            band_indices << bits | hits[hit_starts[band_indices] + hit_offsets] & mask
        )
        cells = cells[run_starts(cells)]
        cell_items = items[cells >> bits]
        band_bases = cells & ~mask
        # A passage must span from its first hit to the hit that reaches its q-gram threshold.
        sizes = self._sizes[:, cell_items]
        required_ends = np.arange(len(cells)) + self._least_shared[:, cell_items]
        threshold_cells = np.append(cells, (len(bands) + 1) << bits).take(
            required_ends - 1, mode="clip"
        )
        lows = np.maximum(threshold_cells + q - sizes, band_bases)
        highs = np.minimum(cells, band_bases + self._lengths[cell_items] - sizes) + 1
        starts = _union_ranges(lows[lows < highs], highs[lows < highs])
        diagonals = bands * self._half_band - self._origins[items]
        return np.array(
            [items[starts >> bits], starts & mask, diagonals[starts >> bits]]
        )

    def _align(
        self,
        chars: np.ndarray,
        items: np.ndarray,
        rows: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run banded alignment, returning a match mask and each match's edit count and end offset.

        Each band has a left margin to allow for matches whose first diagonals share no q-gram.
        """
        width = 3 * self._half_band
        band_starts = diagonals + rows - self._half_band
        passage_starts = self._offsets[items] + rows
        min_lengths = self._sizes[0, items]
        max_lengths = np.minimum(self._lengths[items] - rows, self._longest)
        edits, ends, active = (
            np.full(len(items), -1),
            band_starts.copy(),
            np.arange(len(items)),
        )
        region = chars.take(band_starts + np.arange(width)[:, None], mode="clip")
        costs = np.zeros(region.shape, np.min_scalar_type(self._longest + width))
        for size in range(1, self._longest + 1):
            next_costs = costs + (
                region
                != self._chars.take(passage_starts[active] + size - 1, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Propagate insertion costs with doubling steps; longer runs would exceed the budget.
            for step in (1 << power for power in range(self._half_band.bit_length())):
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs, min_costs = next_costs, next_costs.min(axis=0)
            is_pending = (
                (edits[active] < 0)
                & (size <= max_lengths[active])
                & (min_costs <= self._budgets[-1])
            )
            is_match = (
                is_pending
                & (size >= min_lengths[active])
                & (min_costs <= self._budgets[size])
            )
            edits[active[is_match]] = min_costs[is_match]
            ends[active[is_match]] += size + costs[:, is_match].argmin(axis=0)
            if not is_pending.any():
                break
            if 2 * is_pending.sum() < len(active):
                active, costs, region = (
                    array.compress(is_pending, -1) for array in (active, costs, region)
                )
            next_chars = chars.take(band_starts[active] + size + width - 1, mode="clip")
            region = np.vstack([region[1:], next_chars])
        is_match = edits >= 0
        return is_match, edits[is_match], ends[is_match]


class _GramTable:
    """Hash index of q-gram positions in a set of items. Collisions only add false-positive hits."""

    def __init__(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        items: np.ndarray,
        origins: np.ndarray,
        q: int,
        least_shared: int,
    ):
        item_indices, rows = expand_counts(np.diff(offsets)[items] - q + 1)
        self.q, self.least_shared = q, least_shared
        self._bits = min(len(rows).bit_length() + 4, 23)
        slots = self._slots(chars)[offsets[items[item_indices]] + rows]
        self._starts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._starts) > 0
        order = np.argsort(slots)
        self._diagonals = (origins[items[item_indices]] - rows)[order]
        self._rows = rows[order]

    def look_up(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first entry and entry count of each q-gram found in the table."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_used[slots])
        slots = slots[positions]
        entry_starts = self._starts[slots]
        return positions, entry_starts, self._starts[slots + 1] - entry_starts

    def hits(
        self, positions: np.ndarray, entry_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shared q-gram's diagonal, offset by its item's origin, and its item row."""
        offsets = counts_to_offsets(counts)
        entries = np.repeat(entry_starts - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return (
            self._diagonals[entries] + np.repeat(positions, counts),
            self._rows[entries],
        )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        low_bytes = Texts(chars.astype(np.uint8), np.array([0, len(chars)]))
        hashes = low_bytes.gram_hashes(0, len(chars), self.q)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the given ranges."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    range_indices, offsets = expand_counts(ends - starts)
    return starts[range_indices] + offsets


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
