"""Tail a folder of messages from its latest offsets, like a broker consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.operators.decoding import decode_avro
from groundswell.operators.skew import fits_broadcast
from groundswell.schema import MESSAGES
from groundswell.sinks.tables import write_once
from groundswell.sources.tables import stream_folder
from groundswell.storage import SharedPath
from groundswell.streaming.job import OutputFolder, StreamJob


def subscribe_from_latest(
    folder: str, job: StreamJob, max_files: int | None = None
) -> DataFrame:
    """Stream the messages after the folder's latest offsets as of the job's first start.

    `started_after` holds the partition's latest offset at that time, or null. These offsets are
    stored in the checkpoint, so a restart delivers messages that arrived while the job was stopped.
    """
    log = (
        job.spark.read.schema(MESSAGES)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    latest_offsets = log.groupBy("partition_no").agg(
        F.max("offset_no").alias("started_after")
    )
    start_offsets = write_once(
        latest_offsets, SharedPath(job.spark, job.checkpoint) / "starting-offsets"
    )
    start_offsets = (
        F.broadcast(start_offsets) if fits_broadcast(start_offsets) else start_offsets
    )
    messages = stream_folder(job.spark, folder, MESSAGES, max_files)
    joined = messages.join(start_offsets, "partition_no", "left")
    return joined.filter("started_after IS NULL OR offset_no > started_after")


def deliver_messages(
    messages: DataFrame, output: str, job: StreamJob, console: bool = True
) -> OutputFolder:
    """Append every message with its `record` and `trigger_no`, and print the valid records."""

    def select_valid_records(delivered: DataFrame) -> DataFrame:
        return delivered.filter(all_not_null("record")).select("record.*")

    console_transform = select_valid_records if console else None
    return job.append_and_show(
        "deliver", decode_avro(messages), output, console_transform
    )
