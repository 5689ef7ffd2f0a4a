"""Tracks the input ingested by a table so that later runs apply only unprocessed rows."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from groundswell.sinks.tables import append_once
from groundswell.sources.slices import iter_arrival_slices
from groundswell.storage import SharedPath, materialize


class IncrementLog:
    """Write-ahead log of numbered input increments.

    A row is new if it is not in any logged increment, regardless of arrival time. A timestamp
    watermark is not enough, since rows may arrive late or tie with the last processed row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = SharedPath(spark, path)

    def is_empty(self) -> bool:
        return not self._root.numbers("part")

    def before(self, increment_no: int) -> DataFrame | None:
        """Return the rows of all increments before `increment_no`, or None if there are none."""
        part_nos = [
            part_no for part_no in self._root.numbers("part") if part_no < increment_no
        ]
        return self._read(*part_nos) if part_nos else None

    def increments(
        self, df: DataFrame, last_applied: int | None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the pending increments with their numbers.

        First replay any that an interrupted run logged after `last_applied`, then log and yield
        the new rows of `df` in arrival order.
        """
        num_logged = len(self._root.numbers("part"))
        for increment_no in range(
            0 if last_applied is None else last_applied + 1, num_logged
        ):
            yield increment_no, self._read(increment_no)
        new_df = (
            materialize(df.exceptAll(self.before(num_logged))) if num_logged else df
        )
        for increment_no, increment in enumerate(
            iter_arrival_slices(new_df), num_logged
        ):
            yield increment_no, append_once(increment, self._root.address, increment_no)

    def _read(self, *part_nos: int) -> DataFrame:
        return self._root.spark.read.parquet(
            *(f"{self._root.address}/part={n}" for n in part_nos)
        )
