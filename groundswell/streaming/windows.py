"""Streaming queries that count answers in time windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import ScoreRule
from groundswell.functions.records import (
    explode_topics,
    all_not_null,
    is_scorable,
    is_yes,
)
from groundswell.functions.times import MINUTE_MS, floor_div, slot_start
from groundswell.operators.combining import pre_aggregate
from groundswell.schema import INSTANT, LONG, TEXT, struct
from groundswell.sinks.tables import (
    TriggerStateTable,
    UpsertTable,
    append_once,
    latest_increment_merge,
)
from groundswell.streaming.clock import as_watermark_column
from groundswell.streaming.folds import BurstAlerts
from groundswell.streaming.job import OutputFolder, StreamJob, cached
from groundswell.streaming.state import fold_batches

RUSH_SESSION_GAP_MS = MINUTE_MS

_COUNT_COLUMNS = ("yes_rows", "no_rows", "other_rows")
_PARTIAL_MINUTE_SCHEMA = struct(
    event_id=TEXT,
    minute_start=INSTANT,
    arrived_at=INSTANT,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)


def sliding_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of `count_topics_sliding`."""
    return UpsertTable(spark, folder, latest_increment_merge("topic", "window_start"))


def activity_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of `track_activity`."""
    return UpsertTable(spark, folder, latest_increment_merge("event_id", "slot_no"))


def count_event_minutes(
    answers: DataFrame,
    output: str,
    late_output: str,
    job: StreamJob,
    grace_ms: int = 2 * MINUTE_MS,
) -> OutputFolder:
    """Append answer counts per event and one-minute mtime window, `grace_ms` after the window ends.

    Answers that arrive after the grace period go to `late_output`. Lateness is based on each row's
    arrival time, so neither trigger boundaries nor client clock skew can close a window early. An
    on-time answer that is read more than the job's `lateness_ms` out of order, after its window has
    closed, also goes to `late_output`; `reason` distinguishes the two cases.

    A watermark would silently drop such answers, so an upstream query, whose clock never lags the
    watermark, separates out the late answers and forwards partial counts for the rest.
    """
    window_close_ms = F.unix_millis("minute_start") + MINUTE_MS + grace_ms
    clock_table = TriggerStateTable(
        job.spark, f"{job.checkpoint}/clock", struct(arrived_at=INSTANT)
    )
    partials = job.folder_of_parts(f"{job.checkpoint}/parts", _PARTIAL_MINUTE_SCHEMA)

    def route_by_lateness(trigger_rows: DataFrame, trigger_no: int) -> None:
        prev_clock = clock_table.before(trigger_no)
        max_arrival = F.max("arrived_at").alias("arrived_at")
        cutoff_ms = (
            prev_clock.agg(F.max(F.unix_millis("arrived_at"))).scalar()
            - job.lateness_ms
        )
        is_on_time = F.coalesce(
            F.unix_millis("arrived_at") < window_close_ms, F.lit(False)
        )
        reason = F.when(~is_on_time, "arrived_late").when(
            window_close_ms <= cutoff_ms, "read_late"
        )
        yes_rows = F.count_if(is_yes())
        no_rows = F.count_if(F.col("response") == "no")
        with cached(trigger_rows.withColumn("reason", reason)) as rows:
            append_once(rows.filter(all_not_null("reason")), late_output, trigger_no)
            by_minute = rows.filter(~all_not_null("reason")).groupBy(
                "event_id", "minute_start"
            )
            totals = by_minute.agg(
                max_arrival, yes_rows, no_rows, F.count("*") - yes_rows - no_rows
            )
            written = append_once(
                totals.toDF(*_PARTIAL_MINUTE_SCHEMA.names), partials.address, trigger_no
            )
        clock_table.store(
            trigger_no, prev_clock.union(written.select("arrived_at")).agg(max_arrival)
        )

    minute_start = slot_start(floor_div(F.col("mtime"), MINUTE_MS), MINUTE_MS)
    valid_answers = answers.filter(all_not_null("mtime", "event_id")).withColumn(
        "minute_start", minute_start
    )
    job.for_each_trigger("late", valid_answers, route_by_lateness)
    watermarked = job.on_arrival_clock(partials.follow())
    closes_at = as_watermark_column(
        watermarked, F.timestamp_millis(window_close_ms), "closes_at"
    )
    counts = (
        watermarked.select(closes_at, "event_id", "minute_start", *_COUNT_COLUMNS)
        .groupBy("closes_at", "event_id", "minute_start")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return job.append("minutes", counts.drop("closes_at"), output)


def alert_on_topic_bursts(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    least_rows: int = 5,
    ratio: float = 4.0,
    memory_minutes: int = 10,
) -> OutputFolder:
    """Append an alert for each arrival minute in which a topic reaches `ratio` times its baseline.

    The baseline is a weighted sum of the previous `memory_minutes`, with a one-minute half-life.
    """
    fold = BurstAlerts(ScoreRule(batch_ms=MINUTE_MS), least_rows, ratio, memory_minutes)
    mentions = answers.filter(is_yes()).select("arrived_at", explode_topics())
    minute_start = slot_start(F.col("batch_no"), MINUTE_MS).alias("minute_start")
    bursts = fold_batches(mentions, "topic", fold, job)
    alerts = bursts.select("topic", minute_start, "yes_rows", "baseline")
    return job.append("alerts", alerts, output)


def count_topics_sliding(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    slide_ms: int = 2 * MINUTE_MS,
    slides: int = 5,
) -> UpsertTable:
    """Upsert yes counts per topic over sliding mtime windows of length `slides` * `slide_ms`.

    Windows never close, so answers are counted no matter how late they arrive.
    """
    mentions = answers.filter(is_yes() & all_not_null("mtime")).select(
        explode_topics(),
        floor_div(F.col("mtime"), slide_ms).alias("step"),
        "mtime",
        F.lit(1).cast("long").alias("rows"),
    )
    step = F.col("step")
    counts = (
        pre_aggregate(
            mentions, ["topic", "step"], ["mtime"], {"rows": "sum", "mtime": "max"}
        )
        .withColumn("first_step", F.explode(F.sequence(step - (slides - 1), step)))
        .groupBy(
            "topic", slot_start(F.col("first_step"), slide_ms).alias("window_start")
        )
        .agg(F.sum("rows").alias("yes_rows"), F.max("mtime").alias("last_mtime"))
    )
    return job.upsert_changes("counts", counts, sliding_counts_table(job.spark, output))


def track_activity(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    silence_ms: int = RUSH_SESSION_GAP_MS,
) -> UpsertTable:
    """Upsert the first and last yes per event and mtime slot, for `rushes` to sessionize.

    The slot length equals the session gap, so a slot never spans two sessions. A late answer
    updates only its own slot, even if it merges two sessions.
    """
    slots = (
        answers.filter(is_scorable())
        .groupBy("event_id", floor_div(F.col("mtime"), silence_ms).alias("slot_no"))
        .agg(
            F.min("mtime").alias("first_mtime"),
            F.max("mtime").alias("last_mtime"),
            F.count("*").alias("yes_rows"),
        )
    )
    return job.upsert_changes("activity", slots, activity_table(job.spark, output))


def rushes(activity: DataFrame, silence_ms: int = RUSH_SESSION_GAP_MS) -> DataFrame:
    """Sessionize each event's yes answers, splitting on gaps longer than `silence_ms`."""
    event_window = Window.partitionBy("event_id").orderBy("slot_no")
    gap_ms = F.col("first_mtime").cast("decimal(20)") - F.lag("last_mtime").over(
        event_window
    )
    return (
        activity.withColumn("opens_rush", gap_ms > silence_ms)
        .withColumn("rush_no", F.count_if("opens_rush").over(event_window))
        .groupBy("event_id", "rush_no")
        .agg(
            F.min("first_mtime").alias("first_mtime"),
            F.max("last_mtime").alias("last_mtime"),
            F.sum("yes_rows").alias("yes_rows"),
        )
        .drop("rush_no")
    )
