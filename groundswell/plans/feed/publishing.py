"""Jobs that run the producer on a replay of the stored feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.times import DAY_MS
from groundswell.operators.decoding import payload_digest, with_decoded_fields
from groundswell.operators.ranking import top
from groundswell.sources.replay import Replay
from groundswell.sources.tables import load_for_decoding, load_table
from groundswell.streaming.connections import GAP_WAIT_MS
from groundswell.streaming.producer import publish_chunks, publish_lines
from groundswell.streaming.scoring import score_messages


def feed_publish_stream(
    spark: SparkSession, data_dir: str, gap_wait_ms: int = DAY_MS
) -> DataFrame:
    """Frame and decode the raw feed, and publish its valid records as keyed Avro messages.

    Returns one row per message, with a digest in place of its payload. Dropped objects leave gaps
    in `object_no`. A stored feed is bounded, so the timeout for a missing chunk can be much longer
    than for a live feed.
    """
    with Replay(load_table(spark, data_dir, "feed_chunks"), "publish") as replay:
        log = publish_chunks(
            replay.stream, replay.folder("log"), replay.job, gap_wait_ms
        )
        replay.play()
    return with_decoded_fields(log.read(), "rsvp_id").select(
        F.col("partition_no").alias("connection_id"),
        F.col("offset_no").alias("object_no"),
        "log_name",
        "message_key",
        "rsvp_id",
        *payload_digest(),
    )


def feed_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each record in the stored feed lines exactly once across a restart.

    The job is stopped halfway and restarted from the same checkpoint. `run_no` identifies the run
    that published each message.
    """
    with Replay(
        load_for_decoding(spark, data_dir, "feed_lines"), "publish-lines"
    ) as replay:
        publish_lines(replay.stream, replay.folder("log"), replay.job, run_no=1)
        replay.play_half()
        log = publish_lines(replay.stream, replay.folder("log"), replay.job, run_no=2)
        replay.play()
    return with_decoded_fields(log.read(), "rsvp_id").select(
        F.col("offset_no").alias("line_id"),
        "message_key",
        "rsvp_id",
        *payload_digest(),
        "run_no",
    )


def feed_to_trends_stream(
    spark: SparkSession, data_dir: str, gap_wait_ms: int = GAP_WAIT_MS
) -> DataFrame:
    """Run the producer and scorer concurrently on one log and return each event's latest score.

    Each job has its own checkpoint. The scorer's allowed lateness covers the time the producer may
    buffer a chunk while waiting for a missing one, so every record counts in its arrival batch.
    """
    with Replay(load_table(spark, data_dir, "feed_chunks"), "feed-to-trends") as replay:
        scorer_job = replay.add_job("scorer-checkpoint", lateness_ms=gap_wait_ms + 1)
        log = publish_chunks(
            replay.stream, replay.folder("log"), replay.job, gap_wait_ms
        )
        scores = score_messages(
            log.follow(),
            replay.folder("scores"),
            replay.folder("quarantine"),
            scorer_job,
        )
        replay.play()
        scorer_job.finish()
    latest_scores = top(scores.read(), 1, ["event_id"], [F.desc("batch_no")])
    return latest_scores.select(
        "event_id", "batch_no", "score", "last_mtime", "yes_count"
    )
