"""The exponentially decayed count used by all trend scores."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundswell.functions.times import truncating_div


@dataclass(frozen=True)
class ScoreRule:
    """The per-batch score update: `score * (1 - decay) ** gap + weight * row_count`.

    Answers are batched by arrival time into tumbling windows of `batch_ms`. Each key has its own
    event-time clock, the maximum answer time in its latest batch, and `gap` is the number of whole
    periods by which a batch advances that clock. A batch of late answers moves the clock backward
    and inflates the score, unless `clamp` keeps the clock at the maximum time seen.
    """

    batch_ms: int = 10_000
    period_ms: int = 10_000
    decay: float = 0.5
    weight: float = 0.5
    clamp: bool = False

    def __post_init__(self) -> None:
        if self.batch_ms <= 0 or self.period_ms <= 0:
            raise ValueError("batch_ms and period_ms must be positive")
        if not 0 <= self.decay < 1:
            raise ValueError("decay must be at least 0 and below 1")

    def gap(self, start_ms: Column, end_ms: Column) -> Column:
        """Return the number of whole periods from `start_ms` to `end_ms`, truncated toward zero."""
        return F.coalesce(
            truncating_div(F.try_subtract(end_ms, start_ms), self.period_ms),
            truncating_div(end_ms.cast("decimal(20)") - start_ms, self.period_ms),
        )

    def periods(self, start_ms: Column, end_ms: Column) -> Column:
        """Return the fractional number of periods from `start_ms` to `end_ms`."""
        elapsed_ms = F.coalesce(
            F.try_subtract(end_ms, start_ms), end_ms.cast("double") - start_ms
        )
        return elapsed_ms / self.period_ms

    def factor(self, periods: Column) -> Column:
        """Return the decay factor: the fraction of a score remaining after `periods`."""
        return F.pow(F.lit(1.0 - self.decay), periods)

    def answer_heat(self, mtime: Column, now: Column) -> Column:
        """Return the weight of one answer at `now` under continuous decay."""
        return self.weight * self.factor(self.periods(mtime, now))

    def advance(
        self, score: float, clock: int | None, row_count: int, max_mtime: int
    ) -> tuple[float, int]:
        """Apply one batch and return the updated score and clock; `clock` is None for a new key."""
        if clock is None:
            return self.weight * row_count, max_mtime
        if self.clamp:
            max_mtime = max(max_mtime, clock)
        periods = abs(max_mtime - clock) // self.period_ms
        try:
            factor = (1.0 - self.decay) ** (periods if max_mtime >= clock else -periods)
        except OverflowError:
            factor = math.inf
        return score * factor + self.weight * row_count, max_mtime


DEFAULT_RULE = ScoreRule()


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def round_for_ranking(score: Column) -> Column:
    """Round half up to nine significant digits, so floating-point error doesn't break ties."""
    return F.format_string("%.8e", score).cast("double")
