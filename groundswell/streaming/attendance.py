"""Streaming jobs that track current RSVPs, headcounts and cancellations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, version_order
from groundswell.functions.times import MINUTE_MS, floor_div
from groundswell.sinks.tables import UpsertTable, append_once, latest_increment_merge
from groundswell.streaming.job import StreamJob, cached
from groundswell.streaming.newest import latest_version_changelog

CANCELLATION_WINDOW_MS = 10 * MINUTE_MS

VERSION_FIELDS = (
    "message_id",
    "arrived_at",
    "mtime",
    "response",
    "guests",
    "event_id",
    "member_id",
)

_ATTENDEE_KEYS = ["event_id", "member_id"]
_COUNT_COLUMNS = ["yes_members", "no_members", "other_members", "guest_sum"]
_GUEST_SUM_TYPE = "decimal(38)"


def current_rsvps_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of `keep_current_rsvps`."""
    return UpsertTable(spark, folder, _get_latest_versions)


def headcounts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of `keep_headcounts`."""
    return UpsertTable(
        spark, folder, latest_increment_merge("event_id"), keys=["event_id"]
    )


def cancellations_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of `match_cancellations`."""
    return UpsertTable(spark, folder, latest_increment_merge("rsvp_id", "no_mtime"))


def keep_current_rsvps(
    answers: DataFrame, output: str, quarantine: str, job: StreamJob
) -> UpsertTable:
    """Maintain the latest version of each RSVP, regardless of arrival order."""
    table = current_rsvps_table(job.spark, output)

    def upsert_micro_batch(micro_batch: DataFrame, trigger_no: int) -> None:
        is_valid = all_not_null("rsvp_id", "mtime")
        versions = micro_batch.filter(is_valid).withColumn(
            "first_mtime", F.col("mtime")
        )
        append_once(micro_batch.filter(~is_valid), quarantine, trigger_no)
        table.upsert(trigger_no, _get_latest_versions(versions))

    job.for_each_trigger("upsert", answers, upsert_micro_batch)
    return table


def keep_headcounts(answers: DataFrame, output: str, job: StreamJob) -> UpsertTable:
    """Maintain expected attendance per event, upserting the events that each micro-batch changes.

    State is keyed by event and member, so popular events do not cause skew. Each micro-batch
    retracts its members' previous contributions and adds their new ones, without reading the
    event's other members.
    """
    headcounts = headcounts_table(job.spark, output)

    def upsert_headcounts(changes: DataFrame, trigger_no: int) -> None:
        with cached(_compute_net_changes(changes)) as net_changes:
            headcounts.upsert(
                trigger_no, _compute_updated_headcounts(net_changes, headcounts)
            )

    is_yes, is_no = (
        F.col("response").eqNullSafe(response) for response in ("yes", "no")
    )
    versions = answers.filter(all_not_null(*_ATTENDEE_KEYS, "mtime")).select(
        *_ATTENDEE_KEYS,
        "mtime",
        F.unix_micros("arrived_at").alias("arrived_us"),
        "message_id",
        is_yes.alias("is_yes"),
        is_no.alias("is_no"),
        F.when(is_yes, F.greatest("guests", F.lit(0))).otherwise(0).alias("guests"),
    )
    non_null_versions = versions.withColumns(
        {
            name: F.coalesce(name, F.lit(-(2**63)))
            for name in ("arrived_us", "message_id")
        }
    )
    job.for_each_trigger(
        "headcounts",
        latest_version_changelog(non_null_versions, _ATTENDEE_KEYS),
        upsert_headcounts,
        "update",
    )
    return headcounts


def match_cancellations(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    window_ms: int = CANCELLATION_WINDOW_MS,
) -> UpsertTable:
    """Match each 'no' to the latest 'yes' for the same RSVP at most `window_ms` earlier.

    State is the set of response times per RSVP and time slot of `window_ms`, with each 'yes' also
    copied to the next slot. A slot therefore holds every candidate match for its 'no' rows, and its
    size is bounded by its length in milliseconds. Each micro-batch recomputes matches only for the
    slots it updates, so a 'yes' is matched however late it arrives.
    """
    slot_no = floor_div(F.col("mtime"), window_ms)
    is_no = F.col("response") == "no"
    slots = (
        answers.filter(
            all_not_null("rsvp_id", "mtime") & F.col("response").isin("yes", "no")
        )
        .withColumn(
            "slot_no", F.explode(F.sequence(slot_no, slot_no + (~is_no).cast("long")))
        )
        .groupBy("rsvp_id", "slot_no")
        .agg(F.collect_set(F.struct("mtime", is_no.alias("is_no"))).alias("answers"))
        .filter(
            "array_contains(answers.is_no, true) AND array_contains(answers.is_no, false)"
        )
    )
    table = cancellations_table(job.spark, output)

    def upsert_matches(updated_slots: DataFrame, trigger_no: int) -> None:
        running_window = Window.partitionBy("rsvp_id", "slot_no").orderBy(
            "mtime", F.desc("is_no")
        )
        last_yes_mtime = F.max(F.when(~F.col("is_no"), F.col("mtime"))).over(
            running_window
        )
        matches = (
            updated_slots.select("rsvp_id", "slot_no", F.inline("answers"))
            .withColumn("yes_mtime", last_yes_mtime)
            .filter(f"is_no AND mtime - yes_mtime <= {window_ms}")
            .selectExpr(
                "rsvp_id",
                "mtime AS no_mtime",
                "yes_mtime",
                "mtime - yes_mtime AS held_ms",
            )
        )
        table.upsert(trigger_no, matches)

    job.for_each_trigger("cancellations", slots, upsert_matches, "update")
    return table


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max_by(F.struct(*VERSION_FIELDS), version_order()).alias(
        "newest"
    )
    merged = versions.groupBy("rsvp_id").agg(
        latest_version, F.min("first_mtime").alias("first_mtime")
    )
    return merged.select("rsvp_id", "newest.*", "first_mtime")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum signed changes to `_COUNT_COLUMNS` per event, dropping events with no net change."""
    is_yes, is_no = F.col("is_yes"), F.col("is_no")
    # Sum guests in a wider type so that one extreme value cannot overflow and fail the stream.
    contributions = (
        is_yes,
        is_no,
        1 - is_yes - is_no,
        F.col("guests").cast(_GUEST_SUM_TYPE),
    )
    sums = (
        F.sum(F.col("sign") * contribution).alias(name)
        for name, contribution in zip(_COUNT_COLUMNS, contributions)
    )
    net_changes = changes.groupBy("event_id").agg(*sums)
    return net_changes.filter(" OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS))


def _compute_updated_headcounts(
    counts: DataFrame, headcounts: UpsertTable
) -> DataFrame:
    if headcounts.exists():
        stored_counts = headcounts.read(counts.select("event_id"))
        counts = counts.unionByName(stored_counts.select(*counts.columns))
    totals = counts.groupBy("event_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    guest_total = F.col("guest_sum").try_cast("long")
    return totals.withColumns(
        {"guest_total": guest_total, "headcount": F.try_add("yes_members", guest_total)}
    )
