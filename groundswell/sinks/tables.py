"""Parquet tables that commit each write as a new folder with a single rename.

Writes are atomic and never overwrite existing data. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell.storage import FolderTracker, SharedPath, new_work_folder

MergeFunction = Callable[[DataFrame], DataFrame]

# Increment number reserved for a table's initial rows. It sorts before all other increments.
FIRST_INCREMENT = -(2**63)
NUM_SHARDS = 1024


def write_once(
    df: DataFrame, target: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to `target` unless it already exists, and return the stored data."""
    if not target.exists():
        with target.drafted() as staging:
            df.write.partitionBy(*partition_by).parquet(staging.address)
    return target.spark.read.schema(df.schema).parquet(target.address)


def append_once(
    df: DataFrame, folder: str, part_no: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a numbered part to a folder. Idempotent for a given `part_no`."""
    return write_once(
        df, SharedPath(df.sparkSession, folder) / f"part={part_no}", partition_by
    )


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return `folder` if provided, otherwise the path of a new working folder."""
    return folder or new_work_folder(spark, prefix)


class VersionedTable:
    """A table that each run replaces with a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = SharedPath(spark, path)

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return max(self._root.numbers("version"), default=0)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version and return the stored data."""
        return write_once(df, self._root / f"version={self.version() + 1}")

    def read(self) -> DataFrame:
        return self._root.spark.read.parquet(
            (self._root / f"version={self.version()}").address
        )


class TriggerStateTable:
    """State persisted between the triggers of a streaming query."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._root = SharedPath(spark, path)
        self._layout = schema
        self._own = FolderTracker()

    def before(self, trigger_no: int) -> DataFrame:
        """Return the latest state before `trigger_no`. A retried trigger reads the same state."""
        prior_triggers = [n for n in self._root.numbers("trigger") if n < trigger_no]
        if not prior_triggers:
            return self._root.spark.createDataFrame([], self._layout).limit(0)
        folder = self._root / f"trigger={prior_triggers[-1]}"
        return self._root.spark.read.schema(self._layout).parquet(folder.address)

    def store(self, trigger_no: int, df: DataFrame) -> None:
        folder = self._root / f"trigger={trigger_no}"
        if not folder.exists():
            write_once(df.select(*self._layout.names), self._own.claim(folder))
        for expired_trigger in self._root.numbers("trigger")[:-2]:
            self._own.release(self._root / f"trigger={expired_trigger}")


class UpsertTable:
    """A merge-on-read table updated by numbered upserts.

    An upsert writes only its own rows, so its cost scales with the increment rather than the table.
    `merge` reduces each key's stored rows, tagged with their `increment_no`, to the current ones.
    It runs on read, and during compaction once the table has `most_parts` parts. Compaction merges
    only the deltas while they are small relative to the base, and otherwise rewrites the whole
    table. Superseded parts written by this instance are deleted one compaction later, giving
    readers time to finish.

    If `keys` is set, files are sorted by a shard derived from the key hash, so a lookup of a few
    keys skips the Parquet pages of all other shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction,
        most_parts: int = 16,
        keys: Sequence[str] = (),
    ):
        self._root = SharedPath(spark, path)
        self._merge = merge
        self._most_parts = most_parts
        self._keys = keys
        self._layout: StructType | None = None
        self._own = FolderTracker()
        self._superseded: list[SharedPath] = []

    def exists(self) -> bool:
        return bool(self._parts())

    def last_increment(self) -> int | None:
        """Return the latest increment number after `FIRST_INCREMENT`, or None if there is none."""
        return max(self._parts().keys() - {FIRST_INCREMENT}, default=None)

    def has_applied(self, increment_no: int) -> bool:
        return any(part_no >= increment_no for part_no in self._parts())

    def upsert(self, increment_no: int, df: DataFrame) -> None:
        """Upsert the pre-merged `df`, unless this increment or a later one has been applied."""
        if self.has_applied(increment_no):
            return
        parts = self._parts()
        if 0 < len(parts) < self._most_parts:
            self._write(df, f"changes={increment_no}")
            return
        label = "whole"
        sizes = [folder.size() for folder in parts.values()]
        if len(parts) > 2 and 4 * sum(sizes[1:]) < sizes[0]:
            label = "merged"
            del parts[min(parts)]
        merged = self._merged({**self._read_parts(parts), increment_no: df})
        self._write(merged, f"{label}={increment_no}")
        for folder in self._superseded:
            self._own.release(folder)
        self._superseded = list(parts.values())

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching `lookup_keys`."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"no table at {self._root.address}")
        predicate = F.lit(True)
        if self._keys and lookup_keys is not None:
            shards = [
                shard
                for (shard,) in lookup_keys.select(self._shard()).distinct().collect()
            ]
            predicate = (
                F.col("_shard").isin(shards)
                if 2 * len(shards) < NUM_SHARDS
                else predicate
            )
        return self._merged(self._read_parts(parts, predicate), lookup_keys)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(NUM_SHARDS))

    def _write(self, df: DataFrame, name: str) -> None:
        if self._keys:
            df = df.withColumn("_shard", self._shard()).sortWithinPartitions("_shard")
        self._layout = df.schema
        write_once(df, self._own.claim(self._root / name))

    def _parts(self) -> dict[int, SharedPath]:
        """Return the table's active folders, keyed by increment number."""
        snapshot_nos = self._root.numbers("whole")
        if not snapshot_nos:
            return {}
        labels = {snapshot_nos[-1]: "whole"}
        labels |= {
            n: "merged" for n in self._root.numbers("merged")[-1:] if n > max(labels)
        }
        labels |= {
            n: "changes" for n in self._root.numbers("changes") if n > max(labels)
        }
        return {
            part_no: self._root / f"{label}={part_no}"
            for part_no, label in labels.items()
        }

    def _read_parts(
        self, parts: dict[int, SharedPath], predicate: Column | str = "true"
    ) -> dict[int, DataFrame]:
        reader = self._root.spark.read
        if self._layout is not None:
            reader = reader.schema(self._layout)
        return {
            part_no: reader.parquet(folder.address).filter(predicate).drop("_shard")
            for part_no, folder in parts.items()
        }

    def _merged(
        self, parts: dict[int, DataFrame], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        numbered_parts = (
            part.withColumn("increment_no", F.lit(n)) for n, part in parts.items()
        )
        df = reduce(lambda acc, part: acc.unionByName(part), numbered_parts)
        if lookup_keys is not None:
            df = df.join(lookup_keys, lookup_keys.columns, "left_semi")
        return (self._merge(df) if len(parts) > 1 else df).drop("increment_no")


def latest_increment_merge(*keys: str) -> MergeFunction:
    """Return a merge function that keeps only the rows of the latest increment for each key."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("increment_no"))

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_age", F.rank().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    return merge
