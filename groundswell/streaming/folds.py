"""Folds that update per-key state one batch at a time.

A fold receives batch aggregates rather than individual RSVPs, so its cost does not grow for hot
keys. States and output rows are tuples matching the fold's `STATE` and `EMITS` schemas.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql.types import ArrayType, StructType

from groundswell.functions.decay import ScoreRule
from groundswell.schema import DOUBLE, FLAG, LONG, TEXT, struct

# Sentinel batch number for state saved by an earlier run; sorts before all other batches.
SAVED_BATCH = -(2**63)

# The new state and an optional output row.
FoldStep = tuple[tuple, tuple | None]


class Batch(NamedTuple):
    """Aggregate of one key's RSVPs in a batch, or a partial aggregate from a single task.

    The first four fields describe the RSVP that arrived first. `moved_rows` counts the `yes_rows`
    that were read after their original batch had closed.
    """

    arrived_us: int
    partition_no: int
    message_id: int
    topics: str
    yes_rows: int
    moved_rows: int
    last_mtime: int
    saved_score: float


@dataclass(frozen=True)
class Fold(ABC):
    """A fold whose state never expires."""

    STATE: ClassVar[StructType]
    EMITS: ClassVar[StructType]

    rule: ScoreRule

    @abstractmethod
    def step(self, state: tuple | None, batch_no: int, batch: Batch) -> FoldStep:
        """Apply one complete batch; `state` is None for a new key."""


class ExpiringFold(Fold):
    """A fold whose state is evicted when the arrival watermark reaches its `expiry_batch`."""

    @abstractmethod
    def expiry_batch(self, state: tuple) -> int:
        """Return the first batch for which `state` is no longer needed."""

    def on_expiry(self, state: tuple) -> tuple | None:
        """Return the row to emit when `state` is evicted, if any."""
        return None


class RunningScore(Fold):
    """Emits the score after every batch. Topics are passed through as JSON."""

    STATE = struct(topics=TEXT, score=DOUBLE, last_mtime=LONG, yes_count=LONG)
    EMITS = StructType(
        [*struct(batch_no=LONG), *STATE, *struct(is_late=FLAG, moved_rows=LONG)]
    )

    def step(self, state: tuple | None, batch_no: int, batch: Batch) -> FoldStep:
        if batch_no == SAVED_BATCH:
            return (
                batch.topics,
                batch.saved_score,
                batch.last_mtime,
                batch.yes_rows,
            ), None
        _, score, last_mtime, yes_count = state or (None, 0.0, None, 0)
        is_late = last_mtime is not None and batch.last_mtime < last_mtime
        score, last_mtime = self.rule.advance(
            score, last_mtime, batch.yes_rows, batch.last_mtime
        )
        state = (batch.topics, score, last_mtime, yes_count + batch.yes_rows)
        return state, (batch_no, *state, is_late, batch.moved_rows)


@dataclass(frozen=True)
class SessionizedScore(ExpiringFold):
    """Expires a key after `silent_batches` without RSVPs and emits each session when it ends."""

    STATE = EMITS = struct(
        first_batch=LONG,
        last_batch=LONG,
        score=DOUBLE,
        last_mtime=LONG,
        yes_count=LONG,
        moved_rows=LONG,
    )

    silent_batches: int

    def expiry_batch(self, state: tuple) -> int:
        _, last_batch, *_ = state
        return last_batch + self.silent_batches + 1

    def on_expiry(self, state: tuple) -> tuple:
        return state

    def step(self, state: tuple | None, batch_no: int, batch: Batch) -> FoldStep:
        closed_session = None
        if state and batch_no >= self.expiry_batch(state):
            closed_session, state = state, None
        first_batch, _, score, last_mtime, yes_count, moved_rows = state or (
            batch_no,
            None,
            0.0,
            None,
            0,
            0,
        )
        score, last_mtime = self.rule.advance(
            score, last_mtime, batch.yes_rows, batch.last_mtime
        )
        counts = yes_count + batch.yes_rows, moved_rows + batch.moved_rows
        return (first_batch, batch_no, score, last_mtime, *counts), closed_session


@dataclass(frozen=True)
class DecayingScore(ExpiringFold):
    """Decays one period per batch and evicts a key once the resulting error is below `tolerance`."""

    STATE = struct(batch_no=LONG, score=DOUBLE)
    EMITS = struct(batch_no=LONG, yes_rows=LONG, score_estimate=DOUBLE, moved_rows=LONG)

    tolerance: float

    def __post_init__(self) -> None:
        if not (self.rule.decay > 0 and 0 < self.tolerance <= self.rule.weight):
            raise ValueError(
                "fading needs some decay, and a tolerance within one answer's weight"
            )

    def expiry_batch(self, state: tuple) -> int:
        # Use half the tolerance to allow for residual error from previously evicted scores.
        batch_no, score = state
        return batch_no + math.ceil(
            math.log(self.tolerance / 2 / score, 1 - self.rule.decay)
        )

    def step(self, state: tuple | None, batch_no: int, batch: Batch) -> FoldStep:
        last_batch, score = state or (batch_no, 0.0)
        score *= (1 - self.rule.decay) ** (batch_no - last_batch)
        score += self.rule.weight * batch.yes_rows
        return (batch_no, score), (batch_no, batch.yes_rows, score, batch.moved_rows)


@dataclass(frozen=True)
class BurstAlerts(ExpiringFold):
    """Alerts when a batch's row count reaches both `least_rows` and `ratio` times the baseline.

    The baseline is the decayed sum of earlier row counts. State holds the counts of the last
    `memory` batches, most recent first.
    """

    STATE = struct(batch_no=LONG, recent_rows=ArrayType(LONG))
    EMITS = struct(batch_no=LONG, yes_rows=LONG, baseline=DOUBLE, moved_rows=LONG)

    least_rows: int
    ratio: float
    memory: int

    def expiry_batch(self, state: tuple) -> int:
        batch_no, _ = state
        return batch_no + self.memory + 1

    def step(self, state: tuple | None, batch_no: int, batch: Batch) -> FoldStep:
        last_batch, recent_counts = state or (batch_no, [])
        previous_counts = (
            [0] * min(batch_no - last_batch - 1, self.memory) + recent_counts
        )[: self.memory]
        state = (batch_no, [batch.yes_rows, *previous_counts][: self.memory])
        if batch.yes_rows < self.least_rows:
            return state, None
        decay_factor = 1 - self.rule.decay
        baseline = math.fsum(
            count * decay_factor**age
            for age, count in enumerate(previous_counts, start=1)
        )
        is_burst = batch.yes_rows >= self.ratio * baseline
        return state, (
            (batch_no, batch.yes_rows, baseline, batch.moved_rows) if is_burst else None
        )
