"""Convert the landed feed to keyed Avro messages and publish each exactly once.

Messages are written to a folder using the message log schema. Consumers can read it directly, or
`forward_to_broker` can forward it to a broker.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.avro import avro_schema
from groundswell.functions.records import all_not_null
from groundswell.operators.decoding import decode_avro, decode_json, encode_messages
from groundswell.schema import LOG_NAME, MESSAGES, PUBLISHED_MESSAGES
from groundswell.sinks.tables import append_once
from groundswell.sources.broker import Broker
from groundswell.storage import SharedPath
from groundswell.streaming.connections import GAP_WAIT_MS, frame_stream
from groundswell.streaming.job import OutputFolder, StreamJob

# Readers of the folder ignore paths that start with an underscore.
SCHEMA_FILE = "_rsvp.avsc"
MISSED_CHUNKS_PATH = "_missed/chunks"


def publish_lines(
    lines: DataFrame, destination: str, job: StreamJob, run_no: int = 1
) -> OutputFolder:
    """Publish each line that contains a single valid record, using `line_id` as the offset.

    The partition is `file_id` if that column exists, otherwise 0.
    """
    write_avro_schema(SharedPath(job.spark, destination) / SCHEMA_FILE)
    partition_expr = (
        f"{'file_id' if 'file_id' in lines.columns else '0L'} AS partition_no"
    )
    raw_records = lines.selectExpr(
        partition_expr, "line_id AS offset_no", "arrived_at", "body"
    )
    return job.append(
        "publish",
        _build_messages(raw_records).withColumn("run_no", F.lit(run_no)),
        destination,
    )


def publish_chunks(
    chunks: DataFrame, destination: str, job: StreamJob, gap_wait_ms: int = GAP_WAIT_MS
) -> OutputFolder:
    """Frame raw bytes and publish the valid records, with one partition per connection.

    The object number is used as the offset. Chunks may arrive out of order: those after a gap are
    buffered for up to `gap_wait_ms` of arrival time. A chunk that still arrives too late is written
    to `MISSED_CHUNKS_PATH` under the destination and does not block the stream.
    """

    def publish(objects: DataFrame, trigger_no: int) -> None:
        renames = {
            "connection_id": "partition_no",
            "object_no": "offset_no",
            "object_text": "body",
        }
        append_once(
            _build_messages(objects.withColumnsRenamed(renames)),
            destination,
            trigger_no,
        )

    write_avro_schema(SharedPath(job.spark, destination) / SCHEMA_FILE)
    frame_stream(
        chunks, publish, f"{destination}/{MISSED_CHUNKS_PATH}", job, gap_wait_ms
    )
    return OutputFolder(job.spark, destination, PUBLISHED_MESSAGES)


def write_avro_schema(path: SharedPath) -> None:
    """Write the Avro schema if missing. Payloads omit it, so non-Python consumers need this file."""
    if not path.exists():
        path.write_text(json.dumps(avro_schema(), indent=2))


def show_records(messages: OutputFolder, job: StreamJob) -> None:
    """Print the records as they are published."""
    job.show(decode_avro(messages.follow()).select("record.*"))


def forward_to_broker(messages: OutputFolder, broker: Broker, job: StreamJob) -> None:
    """Forward the published messages to a broker with at-least-once delivery."""
    job.start("forward", broker.writer(messages.follow()))


def _build_messages(raw_records: DataFrame) -> DataFrame:
    messages = encode_messages(decode_json(raw_records).filter(~all_not_null("reason")))
    return messages.select(*MESSAGES.names, F.lit(LOG_NAME).alias("log_name"))
