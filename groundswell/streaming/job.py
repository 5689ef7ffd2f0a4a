"""Lifecycle management for the queries of a streaming job."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from operator import eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from groundswell.session import temporary_settings
from groundswell.sinks.console import print_rows
from groundswell.sinks.tables import UpsertTable, append_once, write_once
from groundswell.sources.tables import read_folder, stream_folder
from groundswell.storage import SharedPath
from groundswell.streaming.clock import (
    END_OF_STREAM,
    TICK,
    with_arrival_watermark,
    with_end,
)

BUCKETS_PER_PARTITION = 4

_log = logging.getLogger(__name__)

_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class OutputFolder:
    """A folder that a job appends to."""

    spark: SparkSession
    address: str
    layout: StructType

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        return read_folder(self.spark, self.address, self.layout)

    def follow(self) -> DataFrame:
        """Read committed rows as a stream."""
        return stream_folder(self.spark, self.address, self.layout)


@dataclass
class StreamJob:
    """A group of streaming queries that share a checkpoint location and trigger interval.

    Restarting a job with the same `checkpoint` and outputs resumes it. `lateness_ms` is how far a
    row's `arrived_at` may lag that of rows in earlier triggers; batches and windows stay open that
    much longer. `idle_triggers` enables no-data micro-batches; without them, results closed by one
    trigger are emitted only by the next trigger with input. `state_buckets` is the number of Python
    calls a trigger uses to fold its keys. It defaults to a few per shuffle partition and is fixed
    by the checkpoint's first run.
    """

    spark: SparkSession
    checkpoint: str
    trigger_seconds: float = 10
    lateness_ms: int = 10_000
    idle_triggers: bool = True
    state_buckets: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)
    _has_watermark: bool = field(default=False, init=False)
    _last_logged: dict[str, int] = field(default_factory=dict, init=False)

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("a streaming job needs a checkpoint location")
        self._signals = SharedPath(self.spark, self.checkpoint) / "signals"

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def on_arrival_clock(self, rows: DataFrame) -> DataFrame:
        """Add a watermark on `arrived_at` that `finish` can advance past every window."""
        self._signals.make_folder()
        self._has_watermark = True
        return with_arrival_watermark(rows, self._signals.address, self.lateness_ms)

    def with_end(self, rows: DataFrame) -> DataFrame:
        """Add an `is_end` column that is true only for the sentinel row sent by `finish`."""
        self._signals.make_folder()
        return with_end(rows, self._signals.address)

    def at_first_start(
        self, query_name: str, rows: DataFrame | None
    ) -> DataFrame | None:
        """Return a stream that emits `rows` once, in the query's first ever trigger.

        A restart ignores `rows` and gets the same, already consumed stream.
        """
        root = SharedPath(self.spark, self.checkpoint)
        folder = root / f"{query_name}-start"
        if rows is not None and not (root / query_name).exists():
            write_once(rows, folder)
        if not folder.exists():
            return None
        schema = self.spark.read.parquet(folder.address).schema
        return stream_folder(self.spark, folder.address, schema)

    def pinned_state_buckets(self) -> int:
        """Return `state_buckets` of the checkpoint's first run; changing it would lose all state."""
        root = SharedPath(self.spark, self.checkpoint)
        conf_key = "spark.sql.shuffle.partitions"
        if not root.numbers("state_buckets"):
            default_buckets = BUCKETS_PER_PARTITION * int(
                self.settings.get(conf_key) or self.spark.conf.get(conf_key)
            )
            (
                root / f"state_buckets={self.state_buckets or default_buckets}"
            ).make_folder()
        return root.numbers("state_buckets")[0]

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query that checkpoints to the `name` subfolder of the job's checkpoint."""
        if any(signal.startswith(END_OF_STREAM) for signal in self._signals.names()):
            raise ValueError(
                f"the stream of {self.checkpoint} was drained, which closed its batches for good;"
                " use a new checkpoint, and carry scores over with `snapshot` and `--saved-scores`"
            )
        idle_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.idle_triggers
            ).lower()
        }
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        writer = writer.trigger(
            processingTime=f"{round(self.trigger_seconds * 1000)} milliseconds"
        )
        with temporary_settings(
            self.spark, {**_SETTINGS, **idle_settings, **self.settings}
        ):
            self.queries[name] = writer.start()

    def append(self, name: str, rows: DataFrame, folder: str) -> OutputFolder:
        """Append every row to a Parquet folder, exactly once."""
        self.start(name, rows.writeStream.format("parquet").option("path", folder))
        return OutputFolder(self.spark, folder, rows.schema)

    def append_and_show(
        self,
        name: str,
        rows: DataFrame,
        folder: str,
        display_fn: Callable[[DataFrame], DataFrame] | None,
    ) -> OutputFolder:
        """Append rows with their `trigger_no` and print them via `display_fn` in the same trigger."""

        def with_trigger_no(df: DataFrame, trigger_no: int) -> DataFrame:
            return df.withColumn("trigger_no", F.lit(trigger_no).cast("long"))

        def write_micro_batch(micro_batch: DataFrame, trigger_no: int) -> None:
            written_df = append_once(
                with_trigger_no(micro_batch, trigger_no), folder, trigger_no
            )
            if display_fn:
                print_rows(display_fn(written_df))

        output = self.folder_of_parts(folder, with_trigger_no(rows, 0).schema)
        self.for_each_trigger(name, rows, write_micro_batch)
        return output

    def folder_of_parts(self, folder: str, schema: StructType) -> OutputFolder:
        """Create a folder for `append_once` that can be read or streamed before the first write."""
        SharedPath(self.spark, folder).make_folder()
        return OutputFolder(self.spark, folder, schema)

    def for_each_trigger(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its trigger number to `handler`, which must be idempotent."""
        may_be_replay = (SharedPath(self.spark, self.checkpoint) / name).exists()

        def process_micro_batch(micro_batch: DataFrame, trigger_no: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # State is saved only if the rows are evaluated, which a replay may otherwise skip.
                micro_batch.write.format("noop").mode("append").save()
                may_be_replay = False
            handler(micro_batch, trigger_no)

        self.start(
            name, rows.writeStream.outputMode(mode).foreachBatch(process_micro_batch)
        )

    def upsert_changes(
        self, name: str, aggregate: DataFrame, table: UpsertTable
    ) -> UpsertTable:
        """Upsert the changed rows of a streaming aggregate on every trigger."""
        self.for_each_trigger(
            name,
            aggregate,
            lambda rows, trigger_no: table.upsert(trigger_no, rows),
            "update",
        )
        return table

    def show(self, rows: DataFrame) -> None:
        """Print all rows of each micro-batch without truncating values."""
        self.start(
            "console", rows.writeStream.foreachBatch(lambda df, _: print_rows(df))
        )

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries.values():
            query.processAllAvailable()

    def flush(self) -> None:
        """Process all available input and emit the batches and windows it has closed."""
        self.catch_up()
        if self._has_watermark and not self.idle_triggers:
            self._signal(TICK)

    def finish(self) -> None:
        """End the stream permanently: close and emit all open batches and windows, then stop.

        All remaining input must fit in the next trigger, which `drain` ensures. A job that held
        anything open cannot be restarted from this checkpoint.
        """
        # A watermark applies one trigger late; otherwise the end signal could overtake the input.
        if len(self.queries) > 1 or not self._has_watermark:
            self.catch_up()
        self._signal(END_OF_STREAM)
        self.flush()
        self.stop()

    def drain(self) -> None:
        """Process all available input, then `finish`."""
        self.catch_up()
        self.finish()

    def keeps_running(self, seconds: float = 1) -> bool:
        """Sleep, log progress and return whether all queries are active; raise if one failed."""
        time.sleep(seconds)
        is_running = bool(self.queries) and all(
            query.isActive for query in self.queries.values()
        )
        for name, query in self.queries.items():
            if failure := query.exception():
                raise failure
            self._log_progress(name, query)
        return is_running

    def await_trigger(self, write_input: Callable[[], None] | None = None) -> None:
        """Wait for the first trigger, or the one that reads what `write_input` adds atomically."""

        def get_end_offsets() -> list[list[str]]:
            reports = (query.lastProgress for query in self.queries.values())
            return [
                [source.endOffset for source in report.sources] if report else []
                for report in reports
            ]

        initial_offsets = get_end_offsets() if write_input else [[]] * len(self.queries)
        if write_input:
            write_input()
        while self.keeps_running(0.1) and any(
            map(eq, get_end_offsets(), initial_offsets)
        ):
            pass

    def stop(self) -> None:
        """Stop all queries, leaving open batches in state so the job can be resumed."""
        while self.queries:
            _, last_started = self.queries.popitem()
            last_started.stop()

    def _signal(self, signal: str) -> None:
        if self._signals.exists():
            (self._signals / f"{signal}-{uuid.uuid4().hex}").write_text(signal)
            self.catch_up()

    def _log_progress(self, name: str, query: StreamingQuery) -> None:
        latest_report = query.lastProgress
        last_logged_id = self._last_logged.get(name, -1)
        if latest_report is None or latest_report.batchId == last_logged_id:
            return
        for report in query.recentProgress:
            # A report without an `addBatch` duration only means the query is waiting for input.
            if report.batchId > last_logged_id and "addBatch" in report.durationMs:
                self._last_logged[name] = report.batchId
                _log.info(
                    "%s: %d rows in %d ms",
                    name,
                    report.numInputRows,
                    report.batchDuration,
                )
                for metrics in filter(any, report.observedMetrics.values()):
                    _log.warning("%s: %s", name, metrics.asDict())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
