"""Path utilities and scratch storage on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.address = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.address)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.address}/{name}")

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def numbers(self, label: str) -> list[int]:
        """Return the numbers of the entries named `label=<number>`, in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    @contextmanager
    def drafted(self) -> Iterator["SharedPath"]:
        """Yield a sibling staging path hidden from readers; rename it to this path on success."""
        parent = self._path.getParent().toString()
        staging = SharedPath(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        yield staging
        staging.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Atomically rename this path to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.address} to {target.address}")

    def write_text(self, text: str) -> None:
        """Atomically write `text` to this file, which must not exist."""
        with self.drafted() as staging, closing(
            self._files.create(staging._path, False)
        ) as stream:
            stream.write(bytearray(text.encode()))


class FolderTracker:
    """Tracks the folders created by a run so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: dict[str, SharedPath] = {}

    def claim(self, folder: SharedPath) -> SharedPath:
        """Register a folder that the caller is about to create."""
        if folder.exists():
            raise FileExistsError(folder.address)
        self._made[folder.address] = folder
        return folder

    def release(self, folder: SharedPath) -> None:
        """Delete the folder if this run created it."""
        if self._made.pop(folder.address, None):
            folder._files.delete(folder._path, True)

    def release_all(self) -> None:
        for folder in list(self._made.values()):
            self.release(folder)


_scratch_folders: ContextVar[FolderTracker | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete the tables created by `materialize_as_table` within the block.

    Results derived from them must be written or checkpointed inside the block. Tables created by
    other threads are not affected.
    """
    tracker = FolderTracker()
    token = _scratch_folders.set(tracker)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        tracker.release_all()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="groundswell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new working folder under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that the result survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square on every pass.
    """
    folder = new_work_folder(df.sparkSession, "table")
    if tracker := _scratch_folders.get():
        tracker.claim(SharedPath(df.sparkSession, folder))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
