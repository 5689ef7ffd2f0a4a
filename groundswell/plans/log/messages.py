"""Jobs that write and read the log's Avro messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes
from groundswell.functions.times import hour_label
from groundswell.operators import offsets
from groundswell.operators.answers import (
    archive_to_records,
    to_answers,
    with_lists_as_text,
)
from groundswell.operators.decoding import (
    decode_avro,
    decode_fallback_formats,
    encode_messages,
    payload_digest,
    record_fingerprint,
)
from groundswell.sinks.tables import VersionedTable, append_once, resolve_output_folder
from groundswell.sources.replay import SUBSCRIBED_AT, Replay, replay_growing_log
from groundswell.sources.tables import load_for_decoding, load_table
from groundswell.storage import SharedPath
from groundswell.streaming.archive import archive_messages
from groundswell.streaming.job import StreamJob
from groundswell.streaming.producer import write_avro_schema
from groundswell.streaming.tailing import deliver_messages, subscribe_from_latest


def message_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole log from its earliest offsets, with every field as a column.

    Returns one row per message with a valid payload, including retries. Invalid payloads are
    skipped.
    """
    records = decode_avro(load_for_decoding(spark, data_dir, "rsvp_messages")).filter(
        all_not_null("record")
    )
    return with_lists_as_text(
        to_answers(records.select("partition_no", "offset_no", "record"))
    )


def message_log_tail_stream(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = SUBSCRIBED_AT,
    trigger_seconds: float = StreamJob.trigger_seconds,
    console: bool = True,
) -> DataFrame:
    """Tail the log from its latest offsets, printing and storing new messages on each trigger.

    Implements the `tail` command. Messages already in the log at `subscribed_at` are skipped; the
    rest arrive while the job runs on a processing-time trigger (10 seconds by default). Returns one
    row per delivered message, valid or not. `started_after` is the exclusive starting offset of the
    message's partition.
    """
    with replay_growing_log(
        spark, data_dir, "tail", subscribed_at, trigger_seconds
    ) as replay:
        messages = subscribe_from_latest(replay.source, replay.job)
        delivered = deliver_messages(
            messages, replay.folder("messages"), replay.job, console
        )
        replay.play_live()
    answers = to_answers(
        delivered.read().withColumn("is_valid", all_not_null("record"))
    )
    fields = ["rsvp_id", "event_id", "response", "mtime", "trigger_no"]
    return answers.select(
        "partition_no", "offset_no", "started_after", "is_valid", *fields
    )


def recover_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of invalid payloads and recover JSON or header-prefixed records.

    Returns one row per invalid message. The record fields are null if recovery fails.
    """
    decoded = decode_avro(
        load_for_decoding(spark, data_dir, "rsvp_messages"), ["rsvp_id"]
    )
    recovered = to_answers(
        decode_fallback_formats(decoded.filter(~all_not_null("record")).drop("record"))
    )
    fields = ["rsvp_id", "event_id", "response", "mtime"]
    return recovered.select("partition_no", "offset_no", "payload_format", *fields)


def message_log_resume(
    spark: SparkSession,
    data_dir: str,
    consumer: str = "trend_scorer",
    output: str | None = None,
) -> DataFrame:
    """Deliver a consumer's unconsumed messages, then commit its new offsets.

    Offsets are committed to a copy of the offsets table under `output`, from which the next run
    with that `output` resumes. If a run fails between the two steps, the next one finds the
    messages already delivered and only commits the offsets.
    """
    output = resolve_output_folder(spark, output, "resume")
    offsets_table = VersionedTable(spark, f"{output}/stored_offsets")
    stored_offsets = (
        offsets_table.read()
        if offsets_table.version()
        else load_table(spark, data_dir, "stored_offsets")
    )
    messages = load_table(spark, data_dir, "rsvp_messages")
    pending = offsets.get_unconsumed_messages(messages, stored_offsets, consumer)
    decoded = decode_avro(pending, ["rsvp_id", "event.event_id", "response", "mtime"])
    answers = to_answers(decoded.withColumn("is_valid", all_not_null("record")))
    delivered = append_once(answers, f"{output}/delivered", offsets_table.version())
    offsets_table.replace(offsets.advance(stored_offsets, delivered, consumer))
    fields = ["rsvp_id", "event_id", "response", "mtime"]
    return delivered.select(
        "partition_no", "offset_no", "resumed_after", "is_valid", *fields
    )


def encode_avro_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the archive as keyed Avro messages with their schema, and verify the round trip.

    Returns one row per archive row, with its payload digest and the ids decoded from the payload.
    The job fails if any written payload does not decode to its source record.
    """
    output = resolve_output_folder(spark, output, "republish")
    write_avro_schema(SharedPath(spark, output) / "rsvp.avsc")
    messages = encode_messages(
        archive_to_records(load_for_decoding(spark, data_dir, "rsvps"))
    )
    fingerprinted = messages.withColumn("fingerprint", record_fingerprint()).drop(
        "record"
    )
    written = VersionedTable(spark, f"{output}/messages").replace(fingerprinted)

    error_message = F.format_string(
        "message %d does not decode to its record", "message_id"
    )
    round_trip_ok = F.assert_true(
        record_fingerprint() == F.col("fingerprint"), error_message
    ).isNull()
    verified = to_answers(decode_avro(written).filter(round_trip_ok)).select(
        "message_id", "message_key", *payload_digest(), "rsvp_id", "event_id", "mtime"
    )
    return VersionedTable(spark, f"{output}/receipts").replace(verified)


def archive_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into an archive partitioned by day and hour, and count rows per partition.

    Records are partitioned by the UTC hour of their mtime, however late they arrive. Returns one
    row per hour, an 'unknown' row for records of unknown time and a 'quarantine' row for invalid
    payloads.
    """
    with Replay(
        load_for_decoding(spark, data_dir, "rsvp_messages"), "archive"
    ) as replay:
        archive, quarantine = archive_messages(
            replay.stream,
            replay.folder("archive"),
            replay.folder("quarantine"),
            replay.job,
        )
        replay.play()
    hour = F.coalesce(hour_label(F.col("day"), F.col("hour")), F.lit("unknown"))
    archived = archive.read().select(hour.alias("folder"), "response", "event.event_id")
    quarantined = quarantine.read().select(F.lit("quarantine").alias("folder"))
    return (
        archived.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_yes()).alias("yes_rows"),
            F.count_distinct("event_id").alias("event_count"),
        )
    )
