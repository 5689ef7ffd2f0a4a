"""RSVP archive partitioned by day and hour, with small appends compacted into few sorted files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from groundswell.functions.times import hour_label
from groundswell.operators.answers import time_partition_columns
from groundswell.operators.ordered import with_row_number
from groundswell.operators.skew import skew_aware_join
from groundswell.schema import INT, LONG, RSVPS, struct
from groundswell.session import temporary_settings
from groundswell.sinks.tables import write_once
from groundswell.sources.slices import iter_arrival_slices
from groundswell.storage import (
    FolderTracker,
    SharedPath,
    materialize,
    materialize_as_table,
    scratch_tables,
)

FILE_ROWS = 1_000_000
# On-disk bytes per sort task. The records are over ten times larger in memory.
SORT_TASK_BYTES = 16 << 20

_APPEND_SETTINGS = {
    # Keep one writer open per hourly partition so that tasks do not have to sort their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Keep row groups small: each open writer buffers one in memory, and scans cannot split them.
    "parquet.block.size": str(SORT_TASK_BYTES // 2),
    # Writers would also buffer a dictionary per column; zstd compresses about as well without them.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}

_PARTITION_COLUMNS = ["day", "hour"]
_FILE_KEYS = [*_PARTITION_COLUMNS, "file_no"]
_SORT_COLUMNS = ["event.event_id", "arrived_at", "message_id"]
_STORED_SCHEMA = StructType(
    [*RSVPS, *struct(part=LONG, day=DateType(), hour=INT, file_no=INT)]
)


class CompactedArchive:
    """Stores appends in `appended/part=N` and compacts appends up to N into `compacted/part=N`.

    A compaction fully rewrites only the partitions with new rows and commits with an atomic rename.
    Readers load each partition from its latest compaction and union any later appends.
    """

    def __init__(self, spark: SparkSession, address: str):
        self._appended = SharedPath(spark, address) / "appended"
        self._compacted = SharedPath(spark, address) / "compacted"
        self._own = FolderTracker()

    def catch_up(self, rsvps: DataFrame) -> None:
        """Append messages that are not yet archived, in increments ordered by arrival time."""
        if self._last_part(self._appended, self._compacted) >= 0:
            rsvps = materialize(rsvps.join(self.read(), "message_id", "left_anti"))
        for increment in iter_arrival_slices(rsvps):
            self.append(increment)

    def append(self, rsvps: DataFrame) -> None:
        part_no = self._last_part(self._appended, self._compacted) + 1
        path = self._own.claim(self._appended / f"part={part_no}")
        with temporary_settings(rsvps.sparkSession, _APPEND_SETTINGS):
            write_once(
                rsvps.withColumns(time_partition_columns(F.col("mtime"))),
                path,
                _PARTITION_COLUMNS,
            )

    def compact(self) -> None:
        """Rewrite partitions that have new rows, deduplicating messages and sorting by event.

        The new files replace the old ones only after validation that they hold the same messages.
        """
        part_no = self._last_part(self._appended)
        if part_no <= self._last_part(self._compacted):
            return
        changed = self._appended_since().select("folder").distinct()
        old = skew_aware_join(
            self.read(), changed, ["folder"], "message_id", "left_semi"
        ).drop("file_no")
        with scratch_tables(), (
            self._compacted / f"part={part_no}"
        ).drafted() as staging:
            new = _deduplicate_and_sort(_file_numbers(old).drop("folder"))
            with temporary_settings(
                staging.spark, _sort_task_settings(staging.spark, self._bytes_gained())
            ):
                new.write.partitionBy(*_FILE_KEYS).parquet(staging.address)
            _assert_same_messages(old, self._rows(staging))
        for appended_no in self._appended.numbers("part"):
            self._own.release(self._appended / f"part={appended_no}")

    def read(self) -> DataFrame:
        """Return the rows with a `folder` partition label; `file_no` is null until compaction."""
        compacted = self._rows(self._compacted)
        if len(self._compacted.numbers("part")) > 1:
            latest = compacted.groupBy("folder").agg(F.max("part").alias("part"))
            compacted = skew_aware_join(
                compacted, latest, ["folder", "part"], "message_id", "left_semi"
            )
        return compacted.unionByName(self._appended_since()).drop("part")

    def _appended_since(self) -> DataFrame:
        return self._rows(self._appended).filter(
            F.col("part") > self._last_part(self._compacted)
        )

    def _bytes_gained(self) -> int:
        last_compacted = self._last_part(self._compacted)
        part_nos = self._appended.numbers("part")
        return sum(
            (self._appended / f"part={n}").size()
            for n in part_nos
            if n > last_compacted
        )

    @staticmethod
    def _last_part(*roots: SharedPath) -> int:
        return max(
            (part_no for root in roots for part_no in root.numbers("part")), default=-1
        )

    @staticmethod
    def _rows(root: SharedPath) -> DataFrame:
        root.make_folder()
        label = F.coalesce(hour_label(F.col("day"), F.col("hour")), F.lit("unknown"))
        return (
            root.spark.read.schema(_STORED_SCHEMA)
            .parquet(root.address)
            .withColumn("folder", label)
        )


def _file_numbers(rows: DataFrame) -> DataFrame:
    """Assign each row a `file_no` by binary search over the sort keys at file boundaries.

    Only the keys are ranked, using range partitioning to handle arbitrary skew across hours.
    The full rows are not shuffled.
    """
    keys = rows.select("folder", *_SORT_COLUMNS)
    ordered = (
        keys.repartitionByRange(*keys.columns)
        .distinct()
        .sortWithinPartitions(*keys.columns)
    )
    indexed = materialize_as_table(
        ordered.withColumn("position", F.monotonically_increasing_id())
    )
    ranked = with_row_number(
        indexed.select("folder", "position"), ["folder"], "position", "rank"
    )
    file_starts = ranked.filter(f"rank > 1 AND (rank - 1) % {FILE_ROWS} = 0").select(
        "position"
    )
    boundaries = (
        indexed.join(F.broadcast(file_starts), "position")
        .groupBy("folder")
        .agg(F.sort_array(F.collect_list(F.struct(*keys.columns[1:]))).alias("starts"))
        .withColumn("bits", F.sequence(F.length(F.bin(F.size("starts"))) - 1, F.lit(0)))
    )

    def binary_search_step(acc: Column, bit: Column) -> Column:
        probe = acc + F.pow(2, bit).cast("int")
        return F.when(
            F.get("starts", probe - 1) <= F.struct(*_SORT_COLUMNS), probe
        ).otherwise(acc)

    file_no = 1 + F.zeroifnull(F.aggregate("bits", F.lit(0), binary_search_step))
    with_boundaries = rows.join(F.broadcast(boundaries), "folder", "left")
    return with_boundaries.select(*rows.columns, file_no.alias("file_no"))


def _deduplicate_and_sort(rows: DataFrame) -> DataFrame:
    """Repartition by output file, then deduplicate and sort, using a single shuffle.

    Pre-sorting improves shuffle compression, as rows of the same event share most of their text.
    """
    sort_cols = [*_FILE_KEYS, "_event_id", *_SORT_COLUMNS[1:]]
    df = rows.withColumn("_event_id", F.col(_SORT_COLUMNS[0]))
    indexed = df.sortWithinPartitions(*sort_cols).withColumn(
        "_at", F.monotonically_increasing_id()
    )
    row_no = F.row_number().over(Window.partitionBy(*sort_cols).orderBy("_at"))
    deduped = (
        indexed.repartition(*_FILE_KEYS)
        .withColumn("_copy_no", row_no)
        .filter("_copy_no = 1")
    )
    return deduped.sortWithinPartitions(*sort_cols).select(*rows.columns)


def _sort_task_settings(spark: SparkSession, stored_bytes: int) -> dict[str, str]:
    """Return settings that cap scan and shuffle partitions at about `SORT_TASK_BYTES`."""
    session_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(session_conf.filesMaxPartitionBytes(), SORT_TASK_BYTES)
    num_partitions = max(
        session_conf.numShufflePartitions(), stored_bytes // SORT_TASK_BYTES
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _assert_same_messages(old: DataFrame, new: DataFrame) -> None:
    """Raise unless `new` contains each distinct row of `old` exactly once, and no other rows."""
    digest = F.xxhash64(
        F.to_json(F.struct(*RSVPS.names)), "arrived_at", "folder"
    ).alias("digest")
    combined = old.select("message_id", digest, F.lit(False).alias("is_new")).union(
        new.select("message_id", digest, F.lit(True))
    )
    is_intact = (F.count_if("is_new") == 1) & (F.count("*") > 1)
    is_intact &= F.min("digest") == F.max("digest")
    checks = combined.groupBy("message_id").agg(is_intact.alias("is_intact"))
    if mismatch := checks.filter("NOT is_intact").first():
        raise ValueError(
            f"compaction would lose or change message {mismatch.message_id}"
        )
