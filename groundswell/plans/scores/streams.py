"""Streaming scoring jobs, run by replaying stored messages and RSVPs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import join_names
from groundswell.sinks.tables import VersionedTable
from groundswell.sources.replay import (
    SUBSCRIBED_AT,
    Replay,
    replay_answers,
    replay_growing_log,
)
from groundswell.sources.tables import load_for_decoding, load_table
from groundswell.streaming import scoring
from groundswell.streaming.job import StreamJob
from groundswell.streaming.pacing import IDLE_POLLS, score_with_partition_alignment
from groundswell.streaming.tailing import subscribe_from_latest

_SCORING_COLUMNS = ("response", "mtime", "event_id")
_STATE_COLUMNS = ("score", "last_mtime", "yes_count")


def trend_scores_stream(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Consume the message log and emit an event's score after every batch that updates it.

    Runs the same job as the `score` command. State never expires. Invalid payloads and yes RSVPs
    missing an mtime or event ID are quarantined.
    """
    with Replay(
        load_for_decoding(spark, data_dir, "rsvp_messages"), "scores"
    ) as replay:
        scores = scoring.score_messages(
            replay.stream,
            replay.folder("scores"),
            replay.folder("quarantine"),
            replay.job,
            rule,
        )
        replay.play()
    return scores.read().select(
        "event_id", "batch_no", _topics_column(), *_STATE_COLUMNS
    )


def trend_scores_disordered_stream(
    spark: SparkSession,
    data_dir: str,
    idle_polls: int = IDLE_POLLS,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Score a log with uneven partition lag, aligning batches to the slowest partition.

    Runs the same job as the `pace` command. A batch closes once every partition active in the last
    `idle_polls` polls has advanced past it. Returns one row per event and batch; `moved_rows`
    counts late RSVPs reassigned to that batch because their original batch had closed.
    """
    messages_df = load_for_decoding(spark, data_dir, "polled_messages")
    with Replay(messages_df, "paced", order=F.col("poll_no")) as replay:
        output = replay.folder("output")
        scores = score_with_partition_alignment(
            replay.stream, output, replay.job, idle_polls, rule
        )
        replay.play()
    return scores.read().select("event_id", "batch_no", *_STATE_COLUMNS, "moved_rows")


def live_broker_trend_console(
    spark: SparkSession,
    data_dir: str,
    rule: ScoreRule = DEFAULT_RULE,
    subscribed_at: datetime = SUBSCRIBED_AT,
    trigger_seconds: float = StreamJob.trigger_seconds,
) -> DataFrame:
    """Tail a log from its latest offsets and print updated events, by default every 10 seconds.

    Runs the same job as the `watch` command, with a directory simulating the broker. Messages
    already in the log at `subscribed_at` are skipped. The rest arrive while the job runs on
    processing time, after which it is stopped. Each trigger is one batch, so scores depend on
    trigger timing but counts do not.
    """
    with replay_growing_log(
        spark, data_dir, "watch", subscribed_at, trigger_seconds
    ) as replay:
        messages_df = subscribe_from_latest(replay.source, replay.job)
        scores = scoring.score_each_trigger(
            messages_df, replay.folder("scores"), replay.job, rule
        )
        replay.play_live()
    return scores.read().select(
        "emitted_at", "event_id", _topics_column(), *_STATE_COLUMNS
    )


def trend_scores_restart(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score the stream in two runs that share a checkpoint, with exactly-once output.

    The job is stopped halfway, possibly mid-batch, and restarted. Only `run_no` is affected.
    """
    with replay_answers(
        spark, data_dir, "restart", *_SCORING_COLUMNS, "topic_names"
    ) as replay:
        output = replay.folder("scores")
        scoring.score_events(replay.stream, output, replay.job, rule, run_no=1)
        replay.play_half()
        scores = scoring.score_events(replay.stream, output, replay.job, rule, run_no=2)
        replay.play()
    return scores.read().select(
        "event_id", "batch_no", _topics_column(), *_STATE_COLUMNS, "run_no"
    )


def trend_scores_clamped(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score the stream with monotonic event time so that late batches cannot inflate scores.

    Returns one row per event and batch. Late RSVPs get full weight, and `is_late` flags a batch
    whose latest RSVP is older than the event's `last_mtime`.
    """
    with replay_answers(spark, data_dir, "clamped", *_SCORING_COLUMNS) as replay:
        clamped = replace(rule, clamp=True)
        scores = scoring.score_events(
            replay.stream, replay.folder("scores"), replay.job, clamped
        )
        replay.play()
    return scores.read().select("event_id", "batch_no", *_STATE_COLUMNS, "is_late")


def trend_warm_start_stream(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score the stream, using the scores saved by a previous deployment as initial state.

    Returns one row per event and batch. Saved events with no new RSVPs remain in state but emit
    no rows.
    """
    initial_state_df = load_table(spark, data_dir, "saved_scores")
    with replay_answers(spark, data_dir, "warm-start", *_SCORING_COLUMNS) as replay:
        output = replay.folder("scores")
        scores = scoring.score_events(
            replay.stream, output, replay.job, rule, initial_state_df
        )
        replay.play()
    return scores.read().select("event_id", "batch_no", *_STATE_COLUMNS)


def trend_state_snapshot(
    spark: SparkSession,
    data_dir: str,
    rule: ScoreRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Score the full stream and export the final state as a table for warm starts.

    Returns one row per event, read from the checkpoint rather than the emitted rows.
    """
    with replay_answers(
        spark, data_dir, "snapshot", *_SCORING_COLUMNS, "topic_names"
    ) as replay:
        scoring.score_events(replay.stream, replay.folder("scores"), replay.job, rule)
        replay.play()
    table = VersionedTable(spark, output or replay.folder("saved_scores"))
    state_df = table.replace(scoring.read_score_state(spark, replay.job.checkpoint))
    return state_df.select(
        "event_id", join_names("event_topics").alias("topics"), *_STATE_COLUMNS
    )


def trend_scores_expiring(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score the stream with a five-minute inactivity timeout, returning one row per event session.

    State size depends only on active events. An expired event that reappears starts a new session.
    """
    with replay_answers(spark, data_dir, "expiring", *_SCORING_COLUMNS) as replay:
        sessions = scoring.score_lives(
            replay.stream, replay.folder("lives"), replay.job, rule
        )
        replay.play()
    return sessions.read().drop("moved_rows")


def small_state_trends_stream(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score on batch time to within 0.001, evicting state once a score becomes negligible.

    Returns one row per event and batch. Decay uses arrival time rather than mtime, so eviction
    times are known in advance and the stream can run indefinitely.
    """
    with replay_answers(spark, data_dir, "fading", "response", "event_id") as replay:
        output = replay.folder("scores")
        scores = scoring.score_with_fading_state(
            replay.stream, output, replay.job, rule
        )
        replay.play()
    return scores.read().drop("moved_rows")


def topic_trend_stream(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Maintain a score per topic and emit one row for each topic updated in a batch.

    A yes RSVP counts once for each of its topics, even if it has no event ID.
    """
    with replay_answers(
        spark, data_dir, "topics", "response", "mtime", "topic_names"
    ) as replay:
        scores = scoring.score_topics(
            replay.stream, replay.folder("scores"), replay.job, rule
        )
        replay.play()
    return scores.read().drop("moved_rows")


def unique_member_trend_stream(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Score events by distinct members so that duplicate or edited RSVPs cannot inflate scores.

    Only a member's first yes RSVP to an event counts, and a later 'no' does not retract it.
    Returns one row per event and batch.
    """
    columns = ("response", "mtime", "event_id", "member_id")
    with replay_answers(spark, data_dir, "members", *columns) as replay:
        output = replay.folder("scores")
        scores = scoring.score_distinct_members(replay.stream, output, replay.job, rule)
        replay.play()
    return scores.read().drop("moved_rows")


def _topics_column() -> Column:
    return join_names("topic_names").alias("topics")
