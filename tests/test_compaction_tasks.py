"""Tests for how many full records each task buffers during archive appends and compaction."""

import re

from pyspark.sql import DataFrameWriter

from groundswell.schema import RSVPS
from groundswell.sinks import compacted_archive
from groundswell.sinks.compacted_archive import CompactedArchive
from groundswell.sources.tables import load_table
from tests.support.compare import assert_same_rows
from tests.support.samples import make_answer, write_tables


def test_append_does_not_sort_rows(spark, awkward_dir, tmp_path):
    CompactedArchive(spark, str(tmp_path)).append(
        load_table(spark, awkward_dir, "rsvps")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_sort_task_count_scales_with_archive_size(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    archive = CompactedArchive(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    split_counts = []
    original_conf = spark.conf.getAll
    archive.append(load_table(spark, awkward_dir, "rsvps"))
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    def explain_and_write(writer, path):
        if "venue" in writer._df.columns:
            writer._df.explain()
            split_counts.append(archive.read().rdd.getNumPartitions())
        original_write(writer, path)

    monkeypatch.setattr(
        compacted_archive, "SORT_TASK_BYTES", stored_bytes // 20, raising=False
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    archive.compact()
    (num_partitions,) = re.findall(
        r"file_no#\d+, (\d+)\), REPARTITION", capsys.readouterr().out
    )
    assert split_counts[0] >= 20 and int(num_partitions) >= 20
    assert spark.conf.getAll == original_conf


def test_preserves_edge_case_rows_when_hourly_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    # Synthetic data: 40 interleaved hours, invalid timestamps, missing events and duplicates.
    rows = [make_answer(n, n, mtime=n % 40 * 3_600_000) for n in range(80)]
    rows += [make_answer(80, 0) | {"mtime": None}, make_answer(81, 0) | {"mtime": -1}]
    rows += [
        make_answer(82, 0, None),
        make_answer(83, 0, ""),
        make_answer(84, 0) | {"event": None, "grp": None},
    ]
    rsvps_df = load_table(spark, write_tables(tmp_path, rsvps=rows * 2), "rsvps")
    archive = CompactedArchive(spark, str(tmp_path / "archive"))
    archive.append(rsvps_df)
    archive.append(rsvps_df.limit(0))
    assert_same_rows(archive.read().select(*RSVPS.names), rsvps_df)
    archive.compact()
    assert_same_rows(archive.read().select(*RSVPS.names), rsvps_df.distinct())
    assert len(list((tmp_path / "archive").rglob("*.parquet"))) == 41
