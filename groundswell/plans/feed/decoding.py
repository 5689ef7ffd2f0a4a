"""Jobs that convert between the feed's JSON and typed records."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.records import all_not_null
from groundswell.operators.answers import (
    archive_to_records,
    to_answers,
    to_json_lines,
    with_lists_as_text,
)
from groundswell.operators.decoding import decode_json, recover_answers
from groundswell.operators.framing import frame_objects
from groundswell.sinks.tables import VersionedTable, resolve_output_folder
from groundswell.sources.tables import load_for_decoding, load_table, stream_text
from groundswell.streaming.job import StreamJob


def frame_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each connection's chunked byte stream into one string per top-level JSON object.

    Chunks may end anywhere, even inside a multibyte character. Objects are numbered per connection,
    whether or not they are valid, and take the arrival time of their last byte.
    """
    return frame_objects(load_table(spark, data_dir, "feed_chunks"))


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid feed lines into flattened records with one column per field.

    Returns one row per fully decoded line. All other lines are handled by `decode_json_rejects`.
    """
    records = decode_json(load_for_decoding(spark, data_dir, "feed_lines")).filter(
        ~all_not_null("reason")
    )
    return with_lists_as_text(to_answers(records.select("line_id", "record")))


def decode_json_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid feed lines along with their rejection reason.

    The reason is 'blank', 'malformed' or 'wrong_type'. The raw body is preserved.
    """
    quarantine = VersionedTable(
        spark, resolve_output_folder(spark, output, "rejected-lines")
    )
    return quarantine.replace(_load_rejected_lines(spark, data_dir))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover RSVPs from rejected lines with multiple objects, an array or malformed trailing data.

    Each line is framed independently. Returns one row per valid record with an `rsvp_id`, which
    distinguishes RSVPs from fragments and error bodies.
    """
    answers = recover_answers(_load_rejected_lines(spark, data_dir))
    return answers.select(
        "line_id", "object_no", "rsvp_id", "event_id", "response", "mtime"
    )


def export_json_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the archive as JSON lines in the feed's format, then decode the files as a stream.

    The files can replace the feed to backfill a new deployment. Returns the records read back, so
    callers can verify that the round trip is lossless. `output` must not contain an earlier export.

    Uncompressed lines are many times larger than the archive, so the files are compressed unless
    `compression` is 'none'. Commands that read lines accept both forms.
    """
    output = resolve_output_folder(spark, output, "feed-export")
    archive = archive_to_records(load_for_decoding(spark, data_dir, "rsvps"))
    to_json_lines(archive).write.text(f"{output}/lines", compression=compression)
    records = decode_json(stream_text(spark, f"{output}/lines")).filter(
        ~all_not_null("reason")
    )
    answers = with_lists_as_text(to_answers(records.select("record")))
    with StreamJob(spark, f"{output}/checkpoint", trigger_seconds=0) as job:
        decoded = job.append("decode", answers, f"{output}/decoded")
        job.drain()
    return decoded.read()


def _load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = decode_json(load_for_decoding(spark, data_dir, "feed_lines"))
    return lines.filter(all_not_null("reason")).select("line_id", "reason", "body")
