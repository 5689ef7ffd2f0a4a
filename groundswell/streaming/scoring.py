"""Streaming queries that maintain a decayed score per event or topic.

Each query filters the relevant answers and selects a fold from `folds`; `state` runs the fold.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import (
    explode_topics,
    all_not_null,
    is_scorable,
    is_yes,
    unscorable_reason,
)
from groundswell.operators.answers import to_answers
from groundswell.operators.combining import first_per_key
from groundswell.operators.decoding import decode_avro, with_decoded_fields
from groundswell.sinks.tables import append_once
from groundswell.streaming.folds import DecayingScore, RunningScore, SessionizedScore
from groundswell.streaming.job import OutputFolder, StreamJob, cached
from groundswell.streaming.state import BatchClosePolicy, fold_batches, read_states

_SCORES_QUERY = "scores"
_VALIDATED_FIELDS = ("response", "mtime", "event.event_id")
_TOPIC_FIELD = "group.group_topics.topic_name"


def decode_answers_for_scoring(messages: DataFrame) -> DataFrame:
    """Decode the fields needed for scoring, using the per-partition offset as `message_id`."""
    answers = with_decoded_fields(messages, *_VALIDATED_FIELDS, _TOPIC_FIELD)
    return answers.withColumnRenamed("offset_no", "message_id")


def decode_and_validate_answers(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Add each message's decoded answer, and a quarantine `reason` if it fails validation."""
    decoded = decode_avro(messages, (*_VALIDATED_FIELDS, *extra_fields))
    answers = to_answers(decoded.withColumn("is_invalid", F.isnull("record")))
    reason = F.when(F.col("is_invalid"), "invalid_payload").otherwise(
        unscorable_reason()
    )
    return answers.withColumn("reason", reason).drop("is_invalid")


def event_scores(
    answers: DataFrame,
    job: StreamJob,
    rule: ScoreRule = DEFAULT_RULE,
    close_policy: BatchClosePolicy = BatchClosePolicy.PROMPTLY,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Return a stream of each event's score after each of its batches.

    If the answers have `topic_names`, each row takes them from the first answer in its batch.
    """
    scorable = answers.filter(is_scorable())
    scores = fold_batches(
        scorable, "event_id", RunningScore(rule), job, close_policy, saved
    )
    return scores.withColumn("topic_names", _parse_topic_names()).drop("topics")


def score_events(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    rule: ScoreRule = DEFAULT_RULE,
    saved_scores: DataFrame | None = None,
    run_no: int = 1,
) -> OutputFolder:
    """Append `event_scores` to a folder, tagging each row with the `run_no` that emitted it.

    `saved_scores` seed the state of a new checkpoint; a restart does not apply them again.
    """
    scores = event_scores(
        answers, job, rule, saved=job.at_first_start(_SCORES_QUERY, saved_scores)
    )
    return job.append(_SCORES_QUERY, scores.withColumn("run_no", F.lit(run_no)), output)


def score_messages(
    messages: DataFrame,
    output: str,
    quarantine: str,
    job: StreamJob,
    rule: ScoreRule = DEFAULT_RULE,
    saved_scores: DataFrame | None = None,
) -> OutputFolder:
    """Score the message log. Invalid payloads and unscorable yes answers go to `quarantine`.

    The log is read and decoded only once: rejected messages pass through the scoring step as JSON.
    """
    answers = decode_and_validate_answers(messages, _TOPIC_FIELD).filter(
        is_scorable() | all_not_null("reason")
    )
    message = F.struct(*messages.columns, "reason").withField(
        "arrived_at", F.unix_micros("arrived_at")
    )
    message_schema = answers.select(message).schema[0].dataType
    extra_columns = {
        "aside": F.when(all_not_null("reason"), F.to_json(message)),
        "message_id": F.col("offset_no"),
    }
    initial_scores = job.at_first_start(_SCORES_QUERY, saved_scores)
    emitted = fold_batches(
        answers.withColumns(extra_columns),
        "event_id",
        RunningScore(rule),
        job,
        saved=initial_scores,
    )

    def select_scores(rows: DataFrame) -> DataFrame:
        scores = rows.filter(~all_not_null("aside")).withColumn(
            "topic_names", _parse_topic_names()
        )
        return scores.drop("topics", "aside")

    def write_outputs(trigger_rows: DataFrame, trigger_no: int) -> None:
        with cached(trigger_rows) as rows:
            rejected = rows.filter(all_not_null("aside")).select(
                F.inline(F.array(F.from_json("aside", message_schema)))
            )
            quarantined = rejected.withColumn(
                "arrived_at", F.timestamp_micros("arrived_at")
            )
            append_once(select_scores(rows), output, trigger_no)
            append_once(quarantined, quarantine, trigger_no)

    folder = job.folder_of_parts(output, select_scores(emitted).schema)
    job.for_each_trigger(_SCORES_QUERY, emitted, write_outputs)
    return folder


def score_each_trigger(
    messages: DataFrame, output: str, job: StreamJob, rule: ScoreRule = DEFAULT_RULE
) -> OutputFolder:
    """Score each trigger as one batch, then immediately write and print the updated events.

    This avoids waiting for batches to close, but makes scores depend on trigger boundaries.
    `emitted_at` is the trigger's wall-clock time.
    """
    scores = event_scores(
        decode_answers_for_scoring(messages), job, rule, BatchClosePolicy.WITH_TRIGGER
    )
    timestamped = scores.withColumn("emitted_at", F.timestamp_millis("batch_no"))
    updated_scores = timestamped.drop("batch_no", "moved_rows")
    return job.append_and_show(_SCORES_QUERY, updated_scores, output, lambda rows: rows)


def score_topics(
    answers: DataFrame, output: str, job: StreamJob, rule: ScoreRule = DEFAULT_RULE
) -> OutputFolder:
    """Maintain a score per topic; a yes answer counts once for each of its topics."""
    mentions = answers.filter(is_yes() & all_not_null("mtime")).select(
        "arrived_at", "mtime", explode_topics()
    )
    scores = fold_batches(mentions, "topic", RunningScore(rule), job).drop(
        "topics", "is_late"
    )
    return job.append(_SCORES_QUERY, scores, output)


def score_distinct_members(
    answers: DataFrame, output: str, job: StreamJob, rule: ScoreRule = DEFAULT_RULE
) -> OutputFolder:
    """Score events using only each member's first yes, so duplicates cannot inflate scores."""
    dedup_keys = ["event_id", "member_id"]
    arrival_order = ["arrived_at", "message_id"]
    scorable = answers.filter(is_scorable() & all_not_null("member_id")).select(
        *dedup_keys, *arrival_order, "mtime"
    )
    # `dropDuplicates` keeps an arbitrary row within a trigger, so select the earliest one first.
    deduplicated = first_per_key(scorable, dedup_keys, arrival_order).dropDuplicates(
        dedup_keys
    )
    scores = fold_batches(deduplicated, "event_id", RunningScore(rule), job).drop(
        "topics", "is_late"
    )
    return job.append(
        _SCORES_QUERY, scores.withColumnRenamed("yes_count", "member_count"), output
    )


def score_lives(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    rule: ScoreRule = DEFAULT_RULE,
    silent_batches: int = 30,
) -> OutputFolder:
    """Expire event state after `silent_batches` without a yes, and append each closed session."""
    scorable = answers.filter(is_scorable()).select("arrived_at", "event_id", "mtime")
    sessions = fold_batches(
        scorable, "event_id", SessionizedScore(rule, silent_batches), job
    )
    return job.append(_SCORES_QUERY, sessions, output)


def score_with_fading_state(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    rule: ScoreRule = DEFAULT_RULE,
    tolerance: float = 0.001,
) -> OutputFolder:
    """Estimate scores on the batch clock within `tolerance`, keeping state only for active events."""
    scorable = answers.filter(is_yes() & all_not_null("event_id")).select(
        "arrived_at", "event_id"
    )
    estimates = fold_batches(scorable, "event_id", DecayingScore(rule, tolerance), job)
    return job.append(_SCORES_QUERY, estimates, output)


def read_score_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the state from an event-scoring job's checkpoint, in the `saved_scores` schema.

    The state covers only closed batches. After `StreamJob.finish`, all batches are closed.
    """
    return read_states(spark, f"{checkpoint}/{_SCORES_QUERY}").select(
        F.col("key").alias("event_id"),
        _parse_topic_names().alias("event_topics"),
        "score",
        "last_mtime",
        "yes_count",
    )


def _parse_topic_names() -> Column:
    return F.from_json(F.nullif("topics", F.lit("null")), "array<string>")
