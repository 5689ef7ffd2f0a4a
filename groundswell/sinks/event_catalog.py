"""Event details table, updated incrementally from answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.sinks.ledger import IncrementLog
from groundswell.sinks.tables import FIRST_INCREMENT, UpsertTable

DETAIL_COLUMNS = (
    "event_name",
    "event_time",
    "event_url",
    "venue_name",
    "group_id",
    "group_name",
)


class EventCatalog:
    """One row per event, with the latest non-null value of each detail column.

    Each value is stored with the version of its source answer, so it cannot be overwritten by a
    null or by an older, late-arriving answer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _merge_latest_details)
        self._ledger = IncrementLog(spark, f"{path}/input")

    def catch_up(self, answers: DataFrame) -> None:
        """Apply all answers not processed by a previous run, regardless of arrival time."""
        df = answers.select(
            "message_id", "arrived_at", "event_id", "mtime", *DETAIL_COLUMNS
        )
        for increment_no, increment in self._ledger.increments(
            df, self._table.last_increment()
        ):
            self.upsert(increment_no, increment)
        if not self._table.exists():
            self.upsert(FIRST_INCREMENT, answers)

    def upsert(self, increment_no: int, answers: DataFrame) -> None:
        """Upsert an increment. Increment numbers must increase; each is applied at most once."""
        version = "mtime, arrived_at, message_id"
        versioned = (
            f"nvl2({c}, struct({version}, {c} AS value), NULL) AS {c}"
            for c in DETAIL_COLUMNS
        )
        updates = answers.filter(all_not_null("event_id", "mtime")).selectExpr(
            "event_id", *versioned, "mtime AS first_mtime", "mtime AS last_mtime"
        )
        self._table.upsert(increment_no, _merge_latest_details(updates))

    def read(self) -> DataFrame:
        return self._table.read().withColumns(
            {name: F.col(name)["value"] for name in DETAIL_COLUMNS}
        )


def _merge_latest_details(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id").agg(
        *(F.max(name).alias(name) for name in DETAIL_COLUMNS),
        F.min("first_mtime").alias("first_mtime"),
        F.max("last_mtime").alias("last_mtime"),
    )
