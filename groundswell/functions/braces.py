"""JSON object boundary detection in a byte stream.

An object extends from '{' to its matching '}'. Inside it, braces in double-quoted strings are
ignored, and a backslash in a string escapes the next byte. Outside objects only '{' is significant.

String-state transitions between consecutive braces are precomputed with vectorized operations, so
the scanner only has to visit the braces.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

OUTSIDE, IN_OBJECT, IN_STRING, AFTER_BACKSLASH = range(4)

# The result of a scan: (exit mode, exit brace depth, number of objects closed).
ScanTransition = tuple[int, int, int]


class Span(NamedTuple):
    """The byte range of a complete or partial object, with the scanner mode and depth after it."""

    start: int
    end: int
    mode: int
    depth: int


def spans(data: bytes, mode: int = OUTSIDE, depth: int = 0) -> Iterator[Span]:
    """Yield the complete and partial object spans in `data`, starting in `mode` at `depth`."""
    braces = _BraceIndex(data, mode == AFTER_BACKSLASH)
    index = 0
    if mode != OUTSIDE:
        index, mode, depth = braces.run_to_close(0, mode != IN_OBJECT, depth)
        yield Span(0, braces.ends[index - 1], mode, depth)
    for start_index, index, mode, depth in braces.objects_from(index):
        yield Span(braces.ends[start_index] - 1, braces.ends[index - 1], mode, depth)


def outcomes(data: bytes) -> list[list[ScanTransition]]:
    """Build the transition table of `data` over all entry states, for `lookup_transition`.

    The table has one list per mode, with one entry per depth starting at 1. The last entry covers
    all depths too large for `data` to close.
    """
    braces = _BraceIndex(data)
    table = [
        [braces.outcome_from_outside(0)],
        braces.by_depth(False),
        braces.by_depth(True),
    ]
    is_escape_sensitive = data[:1] in (b"", b"\\", b'"')
    return [
        *table,
        (
            _BraceIndex(data, True).by_depth(True)
            if is_escape_sensitive
            else table[IN_STRING]
        ),
    ]


def lookup_transition(
    table: list[list[ScanTransition]], mode: int, depth: int
) -> ScanTransition:
    capped_depth = min(depth, len(table[mode]))
    exit_mode, exit_depth, closed_count = table[mode][capped_depth - 1]
    return exit_mode, exit_depth + depth - capped_depth, closed_count


class _BraceIndex:
    """An ordered index of the braces in a buffer, plus an end-of-input sentinel."""

    def __init__(self, data: bytes, after_backslash: bool = False):
        buffer = np.frombuffer(data, np.uint8)
        brace_offsets = np.flatnonzero((buffer == ord("{")) | (buffer == ord("}")))
        is_escaped = _compute_escape_mask(buffer, after_backslash)
        self.ends = [*(brace_offsets + 1).tolist(), len(buffer)]
        self._steps = [*np.where(buffer[brace_offsets] == ord("{"), 1, -1).tolist(), 0]
        self._in_string = _compute_string_transitions(
            buffer, is_escaped, np.append(brace_offsets, len(buffer))
        )
        self._last_string_mode = AFTER_BACKSLASH if is_escaped[-1] else IN_STRING
        self._known: dict[int, ScanTransition] = {}

    def run_to_close(
        self, start_index: int, in_string: bool, depth: int
    ) -> tuple[int, int, int]:
        """Scan until the object closes or the input ends; return the next index, mode and depth."""
        depth_deltas = self._steps
        string_transitions = self._in_string
        for index in range(start_index, len(depth_deltas)):
            in_string = string_transitions[in_string][index]
            if not in_string:
                depth += depth_deltas[index]
                if not depth:
                    return index + 1, OUTSIDE, 0
        return (
            len(depth_deltas),
            self._last_string_mode if in_string else IN_OBJECT,
            depth,
        )

    def objects_from(self, index: int) -> Iterator[tuple[int, int, int, int]]:
        """Starting in `OUTSIDE` mode, yield each object's start index and `run_to_close` result."""
        while index < len(self._steps):
            start_index, index = index, index + 1
            if self._steps[start_index] > 0:
                index, mode, depth = self.run_to_close(index, False, 1)
                yield start_index, index, mode, depth

    def outcome_from_outside(self, index: int) -> ScanTransition:
        """Return the transition for a scan that starts at `index` in `OUTSIDE` mode.

        Scans from different positions soon converge on an object start, so results are memoized.
        """
        mode, depth, closed_count = OUTSIDE, 0, 0
        visited = []
        for start_index, _, mode, depth in self.objects_from(index):
            if start_index in self._known:
                mode, depth, closed_count = self._known[start_index]
                break
            visited.append((start_index, mode == OUTSIDE))
        for start_index, is_closed in reversed(visited):
            closed_count += is_closed
            self._known[start_index] = (mode, depth, closed_count)
        return mode, depth, closed_count

    def by_depth(self, in_string: bool) -> list[ScanTransition]:
        """Return the transitions for scans that start inside an object at depth 1, 2 and so on."""
        transitions = []
        index, mode, depth = self.run_to_close(0, in_string, 1)
        while mode == OUTSIDE:
            exit_mode, exit_depth, closed_count = self.outcome_from_outside(index)
            transitions.append((exit_mode, exit_depth, closed_count + 1))
            index, mode, depth = self.run_to_close(index, False, 1)
        return [*transitions, (mode, depth, 0)]


def _compute_escape_mask(buffer: np.ndarray, after_backslash: bool) -> np.ndarray:
    """Mark each offset, including end of input, that follows an odd-length run of backslashes."""
    offsets = np.flatnonzero(np.append(after_backslash, buffer == ord("\\")))
    run_start = np.maximum.accumulate(
        np.where(np.diff(offsets, prepend=-2) > 1, offsets, 0)
    )
    is_escaped = np.zeros(len(buffer) + 1, bool)
    is_escaped[offsets[(offsets - run_start) % 2 == 0]] = True
    return is_escaped


def _compute_string_transitions(
    buffer: np.ndarray, is_escaped: np.ndarray, offsets: np.ndarray
) -> tuple[list[bool], list[bool]]:
    """Return whether each offset is inside a string, given the state at the previous offset.

    The first list assumes the previous offset was outside a string, the second that it was inside.
    An unescaped quote toggles the state. An escaped quote always leaves the scanner in a string.
    """
    quote_offsets = np.flatnonzero(buffer == ord('"'))
    quote_counts = np.searchsorted(quote_offsets, offsets)
    prev_quote_counts = np.append(0, quote_counts[:-1])
    escaped_ordinals = np.append(
        0, np.where(is_escaped[quote_offsets], np.arange(len(quote_offsets)) + 1, 0)
    )
    last_escaped = np.maximum.accumulate(escaped_ordinals)[quote_counts]
    has_escaped_quote = last_escaped > prev_quote_counts
    state_from_inside = (
        quote_counts - np.maximum(last_escaped, prev_quote_counts)
    ) % 2 == 0
    return (state_from_inside == has_escaped_quote).tolist(), state_from_inside.tolist()
