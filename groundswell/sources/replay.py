"""Replay a stored table through a streaming job in arrival order."""

import math
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.operators.ordered import with_running_max
from groundswell.session import estimate_task_count, temporary_settings
from groundswell.sources.slices import RangeSlices
from groundswell.sources.tables import load_answers, load_table, stream_folder
from groundswell.storage import FolderTracker, SharedPath, materialize, new_work_folder
from groundswell.streaming.job import StreamJob

# Default time at which a consumer subscribes to a replayed log.
SUBSCRIBED_AT = datetime(2024, 5, 31, 23, 30, tzinfo=UTC)
# Slice sizes are approximate, so leave headroom to avoid an extra file for a few excess rows.
FILE_SLACK_FACTOR = 1.05

# The staged copy is read only once, so favor write speed over compression ratio.
_FAST_WRITE_OPTIONS = {"compression": "lz4_raw", "parquet.enable.dictionary": "false"}
# Keep one writer open per slice, with small row groups, so tasks do not have to sort their rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}

LOCAL_CHECKPOINT_SETTINGS = {
    # Without Hadoop's native library, the defaults spawn several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Replay:
    """A single run of a streaming job over a table, in a dedicated working folder.

    Rows are staged once, unchanged, in time slices. `play` moves the slices one at a time into the
    source folder of `stream`, producing one trigger per slice. Slice boundaries are not aligned
    with batches, windows or JSON objects. Exiting the `with` block stops any running jobs and
    deletes the copied rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        prefix: str,
        order: Column | None = None,
        least_slices: int = 2,
        trigger_seconds: float = 0,
    ):
        self.spark = rows.sparkSession
        self._trigger_seconds = trigger_seconds
        self._root = SharedPath(self.spark, new_work_folder(self.spark, prefix))
        self._own = FolderTracker()
        self._copy = self._own.claim(self._root / "input")
        self._staged, self._landed = self._copy / "staged", self._copy / "landed"
        self._slices = RangeSlices.of(rows, order, least_slices)
        self._tasks = estimate_task_count(self.spark, self._slices.rows_per_slice)
        self._waiting = self._stage(rows)
        self._jobs: list[StreamJob] = []
        self._landed.make_folder()
        self.source = self._landed.address
        self.stream = stream_folder(self.spark, self.source, rows.schema)
        self.job = self.add_job("checkpoint")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for job in self._jobs:
            job.stop()
        self._own.release(self._copy)

    def folder(self, name: str) -> str:
        """Return the path of `name` within this run's working folder."""
        return (self._root / name).address

    def add_job(self, name: str, lateness_ms: int = 1) -> StreamJob:
        """Register a job that has its own checkpoint and triggers only on new input."""
        settings = {"spark.sql.shuffle.partitions": str(self._tasks)}
        if self._root.is_local():
            settings |= LOCAL_CHECKPOINT_SETTINGS
        job = StreamJob(
            self.spark,
            self.folder(name),
            trigger_seconds=self._trigger_seconds,
            lateness_ms=lateness_ms,
            idle_triggers=False,
            settings=settings,
        )
        self._jobs.append(job)
        return job

    def play(self) -> None:
        """Feed all remaining slices to the running job, then end its stream."""
        self._feed(len(self._waiting) - 1)
        if self._waiting:
            self._land_next()
        self.job.finish()

    def play_live(self) -> None:
        """Wait for the running job's first trigger, feed one slice per trigger, then stop it."""
        self.job.await_trigger()
        while self._waiting:
            self.job.await_trigger(self._land_next)
        self.job.stop()

    def play_half(self) -> None:
        """Feed half the remaining slices, then stop the running job in a restartable state."""
        self._feed(len(self._waiting) // 2)
        self.job.stop()

    def _stage(self, rows: DataFrame) -> list[int]:
        if self._slices.row_count:
            # Write a file for each streaming task, even if the source table is not splittable.
            rows_per_file = math.ceil(
                self._slices.rows_per_slice / self._tasks * FILE_SLACK_FACTOR
            )
            writer = rows.withColumn(
                "slice", self._slices.slice_no()
            ).write.partitionBy("slice")
            writer = writer.options(**_FAST_WRITE_OPTIONS, **_SMALL_ROW_GROUPS)
            with temporary_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                writer.option("maxRecordsPerFile", rows_per_file).parquet(
                    self._staged.address
                )
        else:
            rows.write.parquet((self._staged / "slice=0").address)
        return self._staged.numbers("slice")

    def _feed(self, num_slices: int) -> None:
        for _ in range(num_slices):
            self._land_next()
            self.job.catch_up()

    def _land_next(self) -> None:
        slice_no = self._waiting.pop(0)
        (self._staged / f"slice={slice_no}").move_to(self._landed / f"slice-{slice_no}")


def replay_answers(
    spark: SparkSession, data_dir: str, prefix: str, *columns: str
) -> Replay:
    """Create a replay of the full archive, projected to the `columns` that the job reads."""
    answers = load_answers(spark, data_dir).select("message_id", "arrived_at", *columns)
    return Replay(answers, prefix)


def replay_growing_log(
    spark: SparkSession,
    data_dir: str,
    prefix: str,
    since: datetime,
    trigger_seconds: float,
) -> Replay:
    """Create a replay of the message log that preserves offset order within each partition.

    Messages due before `since` are preloaded as a backlog.
    """
    log = load_table(spark, data_dir, "rsvp_messages")
    df = materialize(
        with_running_max(log, ["partition_no"], "offset_no", "arrived_at", "due")
    )
    is_new = F.col("due") >= since
    replay = Replay(df.filter(is_new), prefix, F.unix_micros("due"), 3, trigger_seconds)
    df.filter(~is_new).write.parquet(f"{replay.source}/backlog")
    return replay
