"""A file-based streaming source that tests populate one micro-batch at a time."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from groundswell.operators.answers import archive_to_records, to_answers
from groundswell.schema import RSVPS
from groundswell.sources.replay import LOCAL_CHECKPOINT_SETTINGS
from groundswell.sources.tables import stream_folder
from groundswell.streaming.job import StreamJob


class Feed:
    def __init__(self, spark, folder, schema=RSVPS):
        self.source = folder / "source"
        self.output = str(folder / "output")
        self.source.mkdir()
        self.rows = stream_folder(spark, str(self.source), schema)
        self._spark = spark
        self._folder = folder
        self._layout = schema
        self._checkpoint = folder / "checkpoint"

    @property
    def answers(self):
        return to_answers(archive_to_records(self.rows))

    def job(self, **options):
        settings = {"spark.sql.shuffle.partitions": "2", **LOCAL_CHECKPOINT_SETTINGS}
        options = {
            "trigger_seconds": 0,
            "lateness_ms": 1,
            "settings": settings,
            **options,
        }
        return StreamJob(self._spark, str(self._checkpoint), **options)

    def land(self, *rows):
        staging_path = self._folder / "draft"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(self._layout)),
            staging_path,
        )
        staging_path.rename(self.source / f"{len(list(self.source.iterdir()))}.parquet")

    def crash_before_last_commit(self):
        """Switch to a checkpoint copy in which the last micro-batch is written but uncommitted."""

        def ignore_last_commit(folder, names):
            if not folder.endswith("commits"):
                return []
            last_batch_id = max((name for name in names if name.isdigit()), key=int)
            return [last_batch_id, f".{last_batch_id}.crc"]

        checkpoint_copy = self._folder / "crashed"
        self._checkpoint = shutil.copytree(
            self._checkpoint, checkpoint_copy, ignore=ignore_last_commit
        )
