"""Detection of suspicious members: rapid responders and linked accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_scorable
from groundswell.functions.times import MINUTE_MS, floor_div
from groundswell.operators.identity import resolve_person_ids
from groundswell.operators.skew import with_group_size
from groundswell.sources.tables import load_answers
from groundswell.storage import materialize


def rapid_responders(
    spark: SparkSession,
    data_dir: str,
    least_events: int = 5,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Find members who RSVP 'yes' to at least `least_events` distinct events in a sliding window.

    These accounts inflate many scores at once. Returns one row per matching member, with their
    peak window and overall totals.
    """
    answers = load_answers(spark, data_dir).filter(
        is_scorable() & all_not_null("member_id")
    )
    totals = answers.groupBy("member_id").agg(
        F.count_distinct("event_id").alias("event_count"),
        F.count("*").alias("yes_rows"),
    )
    peaks = (
        _events_per_window(answers, window_ms)
        .filter(F.col("events") >= least_events)
        .groupBy("member_id")
        .agg(
            F.max("events").alias("peak_events"),
            F.min_by("mtime", F.struct(-F.col("events"), "mtime")).alias("peak_mtime"),
        )
    )
    return peaks.join(totals.filter(F.col("event_count") >= least_events), "member_id")


def linked_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve member accounts to people using shared third-party service identifiers.

    This avoids counting one person as many. Links are transitive, and blank identifiers are
    ignored. Returns one row per member, with the lowest linked member ID as `person_id`.
    """
    accounts = materialize(resolve_person_ids(load_answers(spark, data_dir)))
    return with_group_size(
        accounts, "person_id", "account_count", spread_by="member_id"
    )


def _events_per_window(answers: DataFrame, window_ms: int) -> DataFrame:
    """Count each member's distinct `events` in the sliding window starting at each `mtime`.

    Time is bucketed into slots of `window_ms`, so each window partition covers at most two windows
    of a member's data. An event leaves the window once the window start passes its last answer in
    the current slot, and re-enters once the window end reaches its first answer in the next slot.
    A running sum of these deltas gives every window's count without a self-join.
    """
    slot_no = floor_div(F.col("mtime"), window_ms)
    offset_ms = F.pmod("mtime", F.lit(window_ms))
    bucketed = answers.select(
        "member_id", "event_id", "mtime", slot_no.alias("no"), offset_ms.alias("at")
    )
    event_bounds = (
        bucketed.selectExpr(
            "*", "stack(2, no, at, -1L, no - 1, -1L, at) AS (slot_no, own, next)"
        )
        .groupBy("member_id", "slot_no", "event_id")
        .agg(F.expr("max(own) AS last"), F.expr("min(nullif(next, -1)) AS next"))
    )
    deltas = event_bounds.selectExpr(
        "member_id",
        "slot_no",
        f"""stack(3, 0L, 1, last + 1, -1, greatest(last, nvl(next, {window_ms})) + 1, 1)
            AS (at, change)""",
    )
    window_starts = bucketed.selectExpr(
        "member_id", "no AS slot_no", "at", "0 AS change", "mtime"
    )
    running_window = Window.partitionBy("member_id", "slot_no").orderBy("at")
    return (
        window_starts.unionByName(
            deltas.filter(F.col("at") < window_ms), allowMissingColumns=True
        )
        .groupBy("member_id", "slot_no", "at")
        .agg(
            F.max("mtime").alias("mtime"),
            F.sum(F.sum("change")).over(running_window).alias("events"),
        )
        .filter(all_not_null("mtime"))
    )
