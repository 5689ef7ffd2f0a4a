"""Streaming jobs that track attendance and bursts of activity per event."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.sources.replay import replay_answers
from groundswell.streaming.attendance import keep_headcounts, match_cancellations
from groundswell.streaming.windows import count_event_minutes, rushes, track_activity


def event_headcount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each event's expected attendance as members RSVP, update guest counts and cancel.

    Only the latest answer per member and event counts. Returns one row per event; `headcount` is
    the 'yes' members plus their guests, treating null or negative guest counts as zero.
    """
    fields = ("event_id", "member_id", "mtime", "response", "guests")
    with replay_answers(spark, data_dir, "headcounts", *fields) as replay:
        headcounts = keep_headcounts(
            replay.stream, replay.folder("headcounts"), replay.job
        )
        replay.play()
    return headcounts.read().drop("guest_sum")


def quick_cancellations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each 'no' to the 'yes' it cancels within ten minutes.

    Returns one row per RSVP and cancellation time, with the latest preceding 'yes' and the time
    between them. The two answers may arrive in either order.
    """
    with replay_answers(
        spark, data_dir, "cancelled", "rsvp_id", "mtime", "response"
    ) as replay:
        matches = match_cancellations(
            replay.stream, replay.folder("matches"), replay.job
        )
        replay.play()
    return matches.read()


def event_minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per event in one-minute tumbling windows, allowing two minutes of lateness.

    Returns one row per event and `mtime` window, written once and never updated. Answers that
    arrive after their window closes are written to a separate late-data directory.
    """
    with replay_answers(
        spark, data_dir, "minutes", "event_id", "mtime", "response"
    ) as replay:
        counts = count_event_minutes(
            replay.stream, replay.folder("counts"), replay.folder("late"), replay.job
        )
        replay.play()
    return counts.read()


def event_rushes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each event's 'yes' answers by `mtime`, splitting on gaps longer than one minute.

    Returns one row per event and session. Late answers are included and may merge two sessions.
    """
    with replay_answers(
        spark, data_dir, "rushes", "event_id", "mtime", "response"
    ) as replay:
        activity = track_activity(replay.stream, replay.folder("activity"), replay.job)
        replay.play()
    return rushes(activity.read())
