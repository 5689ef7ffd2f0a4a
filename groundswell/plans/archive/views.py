"""Simple views of the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.times import to_instant
from groundswell.operators.answers import (
    short_records,
    find_unscorable_answers,
    with_lists_as_text,
)
from groundswell.sinks.tables import VersionedTable, resolve_output_folder
from groundswell.sources.tables import load_answers


def timestamp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all answers with epoch milliseconds converted to timestamps.

    Values outside the years 1 to 9999 become null.
    """
    return load_answers(spark, data_dir).select(
        "message_id",
        "rsvp_id",
        "event_id",
        "response",
        to_instant(F.col("mtime")).alias("responded_at"),
        to_instant(F.col("event_time")).alias("event_starts_at"),
    )


def yes_short_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 'yes' answers as short records and quarantine those that cannot be scored.

    Topic names are stored as an array and returned as a string.
    """
    output = resolve_output_folder(spark, output, "short-records")
    answers = load_answers(spark, data_dir)
    VersionedTable(spark, f"{output}/quarantine").replace(
        find_unscorable_answers(answers)
    )
    stored_records = VersionedTable(spark, f"{output}/records").replace(
        short_records(answers)
    )
    return with_lists_as_text(stored_records)
