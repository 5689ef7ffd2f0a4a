"""Split a stored table into slices of bounded size, in arrival order."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of rows per core in a slice. Larger tables get more slices.
ROWS_PER_CORE = 250_000


@dataclass(frozen=True)
class RangeSlices:
    """Ranges of an integer `order` column with roughly equal row counts. Ties share a slice."""

    order: Column
    ends: list[int]
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, order: Column | None = None, least: int = 2) -> Self:
        """Slice `rows` by `order` (default `arrived_at`), targeting a minimum of `least` slices."""
        order = F.unix_micros("arrived_at") if order is None else order

        def approx_quantiles(count: int) -> Column:
            return F.percentile_approx(
                order, [n / count for n in range(1, count + 1)], 500 * count
            )

        upper_bounds, row_count = rows.agg(
            approx_quantiles(least), F.count("*")
        ).first()
        max_slice_rows = (
            rows.sparkSession.sparkContext.defaultParallelism * ROWS_PER_CORE
        )
        if row_count > least * max_slice_rows:
            (upper_bounds,) = rows.agg(
                approx_quantiles(math.ceil(row_count / max_slice_rows))
            ).first()
        return cls(order, sorted(set(upper_bounds or ())), row_count)

    @property
    def rows_per_slice(self) -> float:
        return self.row_count / max(len(self.ends), 1)

    def slice_no(self) -> Column:
        def bisect(low: int, high: int) -> Column:
            if low >= high:
                return F.lit(low)
            mid = (low + high) // 2
            lower_half = F.when(self.order <= self.ends[mid], bisect(low, mid))
            return lower_half.otherwise(bisect(mid + 1, high))

        return bisect(0, len(self.ends) - 1)


def iter_arrival_slices(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield slices of `rows` in arrival order, using filters that allow predicate pushdown."""
    above_lower_bound = F.lit(True)
    for upper_bound in RangeSlices.of(rows).ends:
        within_upper_bound = F.col("arrived_at") <= F.timestamp_micros(
            F.lit(upper_bound)
        )
        yield rows.filter(above_lower_bound & within_upper_bound)
        above_lower_bound = ~within_upper_bound
