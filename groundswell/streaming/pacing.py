"""Score a log whose partitions are consumed at different rates.

A watermark follows the fastest partition and would close batches that slower partitions have not
reached yet. Instead, an upstream query tracks each partition's progress and assigns every answer to
its final batch. It timestamps the answers with the start of the first open batch, which the scoring
query uses as its event time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import all_not_null, is_scorable
from groundswell.functions.times import arrival_slot, slot_start
from groundswell.operators.skew import skew_aware_join
from groundswell.schema import INSTANT, LONG, TEXT, struct
from groundswell.sinks.tables import TriggerStateTable, append_once
from groundswell.storage import materialize
from groundswell.streaming.job import OutputFolder, StreamJob, cached
from groundswell.streaming.scoring import decode_and_validate_answers, score_events

IDLE_POLLS = 12

# Per partition: the latest poll, the highest batch seen, and the first open batch at that poll.
_PROGRESS_SCHEMA = struct(
    partition_no=LONG, poll_no=LONG, progress=LONG, first_open=LONG
)
_REASSIGNED_COLUMNS = ("partition_no", "offset_no", "own_batch", "batch_no")
_FINALIZED_SCHEMA = struct(
    event_id=TEXT,
    response=TEXT,
    mtime=LONG,
    batch_no=LONG,
    moved_rows=LONG,
    arrived_at=INSTANT,
)


def score_with_partition_alignment(
    messages: DataFrame,
    output: str,
    job: StreamJob,
    idle_polls: int = IDLE_POLLS,
    rule: ScoreRule = DEFAULT_RULE,
) -> OutputFolder:
    """Append each batch's scores to `output`/scores once all active partitions have passed it.

    A partition is active if it delivered a message in the last `idle_polls` polls. If `poll_no` is
    null, each trigger counts as a poll. An answer whose batch closed before its poll is reassigned
    to the first open batch and logged in `output`/moved. Invalid messages go to `output`/quarantine.
    """
    if idle_polls < 1:
        raise ValueError("idle_polls must be positive")
    progress_table = TriggerStateTable(
        job.spark, f"{job.checkpoint}/partitions", _PROGRESS_SCHEMA
    )
    finalized = job.folder_of_parts(f"{job.checkpoint}/settled", _FINALIZED_SCHEMA)

    def finalize_answers(rows: DataFrame, trigger_no: int) -> None:
        prev_progress = progress_table.before(trigger_no)
        last_poll, prev_first_open = prev_progress.agg(
            F.max("poll_no"), F.max("first_open")
        ).first()
        poll_no = F.greatest(F.coalesce("poll_no", F.lit(trigger_no)), F.lit(last_poll))
        position_columns = {
            "poll_no": poll_no,
            "own_batch": arrival_slot(rule.batch_ms),
        }
        with cached(rows) as answers:
            invalid = answers.filter(all_not_null("reason")).select(
                *messages.columns, "reason"
            )
            append_once(invalid, f"{output}/quarantine", trigger_no)
            polled = answers.withColumns(position_columns)
            progress = materialize(_steps(polled, prev_progress))
            polls = materialize(
                _find_first_open_batches(
                    progress, idle_polls, last_poll, prev_first_open
                )
            )
            assigned = _assign_batches(polled.filter(is_scorable()), polls, rule)
            reassigned = assigned.filter("moved_rows > 0").select(*_REASSIGNED_COLUMNS)
            append_once(reassigned, f"{output}/moved", trigger_no)
            append_once(
                assigned.select(*_FINALIZED_SCHEMA.names), finalized.address, trigger_no
            )
        progress_table.store(
            trigger_no,
            progress.filter(~all_not_null("next_poll")).join(polls, "poll_no", "left"),
        )

    job.for_each_trigger(
        "settle", decode_and_validate_answers(messages), finalize_answers
    )
    return score_events(finalized.follow(), f"{output}/scores", job, rule)


def _assign_batches(answers: DataFrame, polls: DataFrame, rule: ScoreRule) -> DataFrame:
    """Add `batch_no` and `moved_rows`, and set `arrived_at` to the start of the first open batch."""
    (first_open,) = polls.agg(F.zeroifnull(F.max("first_open"))).first()
    batch_no = F.greatest("own_batch", "first_open")
    return skew_aware_join(answers, polls, ["poll_no"], "offset_no").withColumns(
        {
            "batch_no": batch_no,
            "moved_rows": (batch_no > F.col("own_batch")).cast("long"),
            "arrived_at": slot_start(F.lit(first_open).cast("long"), rule.batch_ms),
        }
    )


def _steps(polled: DataFrame, prev_progress: DataFrame) -> DataFrame:
    """Return each partition's `progress` and `next_poll` after each of its polls."""
    partition_window = Window.partitionBy("partition_no").orderBy("poll_no")
    return (
        polled.select("partition_no", "poll_no", "own_batch")
        .union(prev_progress.drop("first_open"))
        .groupBy("partition_no", "poll_no")
        .agg(
            F.max(F.max("own_batch")).over(partition_window).alias("progress"),
            F.lead("poll_no").over(partition_window).alias("next_poll"),
        )
    )


def _find_first_open_batches(
    progress: DataFrame,
    idle_polls: int,
    last_poll: int | None,
    prev_first_open: int | None,
) -> DataFrame:
    """Return the `first_open` batch for each poll from `last_poll` onward.

    Each value depends only on earlier polls, so a trigger can safely end mid-poll. The final,
    unpartitioned window processes only one row per poll.
    """
    active_until = F.least(F.col("next_poll") - 1, F.col("poll_no") + (idle_polls - 1))
    preceding_polls = Window.orderBy("poll_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_open = F.greatest(
        F.max("slowest").over(preceding_polls), F.lit(prev_first_open)
    )
    return (
        progress.withColumn("own_poll", F.col("poll_no"))
        .withColumn("poll_no", F.explode(F.sequence("poll_no", active_until)))
        .groupBy("poll_no")
        .agg(F.min("progress").alias("slowest"), F.max("own_poll").alias("newest"))
        .filter(F.col("poll_no") == F.greatest("newest", F.lit(last_poll)))
        .select("poll_no", first_open.alias("first_open"))
    )
