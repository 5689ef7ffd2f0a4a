"""Batch and streaming file sources, always read with an explicit schema."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell import schema
from groundswell.operators.answers import archive_to_records, to_answers
from groundswell.storage import SharedPath

TABLES = {
    "rsvps": schema.RSVPS,
    "rsvp_messages": schema.MESSAGES,
    "polled_messages": schema.POLLED_MESSAGES,
    "feed_chunks": schema.FEED_CHUNKS,
    "feed_lines": schema.FEED_LINES,
    "saved_scores": schema.SAVED_SCORES,
    "stored_offsets": schema.STORED_OFFSETS,
}

# On-disk bytes that justify a separate task when every row has to be decoded.
DECODE_TASK_BYTES = 256 << 10
# Below this on-disk size, shuffling is faster than checking whether a shuffle is needed.
CHEAP_SHUFFLE_BYTES = 16 << 20
ROW_GROUP_BYTES = 128 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet file or folder at `<data_dir>/<name>.parquet`."""
    return read_folder(spark, _table_path(data_dir, name), TABLES[name])


def load_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `load_table`, but repartition if needed for jobs with expensive per-row work."""
    return repartition_if_few_splits(
        load_table(spark, data_dir, name), _table_path(data_dir, name)
    )


def repartition_if_few_splits(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at `path` if too few row groups would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = SharedPath(df.sparkSession, path).size()
    num_tasks = min(num_cores, size_bytes // DECODE_TASK_BYTES + 1)
    if num_tasks == 1 or size_bytes >= num_cores * ROW_GROUP_BYTES:
        return df
    should_shuffle = (
        size_bytes < CHEAP_SHUFFLE_BYTES or 2 * _count_nonempty_splits(df) <= num_tasks
    )
    return df.repartition(num_tasks) if should_shuffle else df


def load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the RSVP archive as flattened answers."""
    return to_answers(archive_to_records(load_table(spark, data_dir, "rsvps")))


def read_folder(
    spark: SparkSession, folder: str, table_schema: StructType
) -> DataFrame:
    """Read the Parquet files in a folder, dropping partition columns not in `table_schema`."""
    return spark.read.schema(table_schema).parquet(folder).select(*table_schema.names)


def stream_folder(
    spark: SparkSession,
    folder: str,
    table_schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(table_schema).option("recursiveFileLookup", True)
    return reader.options(**_rate_limit_options(max_files)).parquet(folder)


def stream_text(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines of text files as `body`, with the file modification time as `arrived_at`."""
    lines = spark.readStream.options(**_rate_limit_options(max_files)).text(folder)
    return lines.selectExpr(
        "_metadata.file_modification_time AS arrived_at", "value AS body"
    )


def stream_numbered_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Like `stream_text`, adding a path hash `file_id` and a `line_id` that increases per file.

    Each split numbers its lines from twice its byte offset, so IDs never overlap between splits.
    """

    def assign_line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = Counter()
        for batch in batches:
            line_ids = []
            for split in zip(
                batch["file_id"].to_pylist(), batch["line_id"].to_pylist()
            ):
                line_counts[split] += 1
                line_ids.append(split[1] + line_counts[split])
            yield batch.set_column(1, "line_id", pa.array(line_ids, pa.int64()))

    reader = spark.readStream.options(**_rate_limit_options(max_files))
    lines = reader.text(folder).selectExpr(
        "shiftrightunsigned(xxhash64(_metadata.file_path), 1) AS file_id",
        "2 * _metadata.file_block_start AS line_id",
        "_metadata.file_modification_time AS arrived_at",
        "value AS body",
    )
    return lines.mapInArrow(assign_line_ids, lines.schema.toNullable())


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _count_nonempty_splits(df: DataFrame) -> int:
    """Count the input splits that contain rows, without reading any columns.

    Each row group is read by a single task, so some splits may be empty.
    """
    return df.select(F.spark_partition_id()).distinct().count()


def _rate_limit_options(max_files: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": max_files} if max_files else {}
