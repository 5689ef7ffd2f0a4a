"""Tests that stored tables stay consistent when writes are retried, interrupted or resumed."""

import pytest
from pyspark.sql import functions as F

from groundswell.plans.archive import sql as archive_sql
from groundswell.plans.archive.upkeep import event_catalog_upsert
from groundswell.plans.scores import sql as scores_sql
from groundswell.plans.scores.history import trend_scores_backfill, trend_table_upsert
from groundswell.session import temporary_settings
from groundswell.sinks.ledger import IncrementLog
from groundswell.sinks.tables import UpsertTable, VersionedTable, latest_increment_merge
from groundswell.sources import slices
from groundswell.storage import (
    FolderTracker,
    SharedPath,
    materialize_as_table,
    scratch_tables,
    new_work_folder,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from tests.support.samples import make_answer, at, write_tables


def make_keyed_table(spark, path, **options):
    return UpsertTable(spark, str(path), latest_increment_merge("id"), **options)


def values(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))


def test_upsert_is_idempotent_per_increment(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(0, values(spark, 0, 2, "first"))
    table.upsert(1, values(spark, 1, 3, "second"))
    for increment_no in (1, 0):
        make_keyed_table(spark, tmp_path).upsert(
            increment_no, values(spark, 0, 9, "again")
        )
    assert dict(table.read().collect()) == {0: "first", 1: "second", 2: "second"}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(0, values(spark, 0, 2, "first"))
    failing_expr = F.when(F.col("id") == 3, F.raise_error("cut short")).otherwise(
        "lost"
    )
    with pytest.raises(Exception, match="cut short"):
        table.upsert(1, spark.range(4).withColumn("value", failing_expr))
    assert dict(table.read().collect()) == {0: "first", 1: "first"}
    table.upsert(1, values(spark, 1, 2, "retried"))
    assert dict(table.read().collect()) == {0: "first", 1: "retried"}


def test_compaction_preserves_rows_and_retains_parts_from_other_runs(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert(0, values(spark, 0, 9, 0))
    table = make_keyed_table(spark, tmp_path, most_parts=2)
    for increment_no in range(1, 5):
        table.upsert(
            increment_no, values(spark, increment_no, increment_no + 2, increment_no)
        )
    assert [value for _, value in sorted(table.read().collect())] == [
        0,
        1,
        2,
        3,
        4,
        4,
        0,
        0,
        0,
    ]
    part_names = {part.name for part in tmp_path.iterdir()}
    assert part_names == {"whole=0", "whole=2", "changes=3", "whole=4"}


def test_folder_tracker_removes_only_folders_it_owns(spark, tmp_path):
    tracker = FolderTracker()
    existing_dir = SharedPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        tracker.claim(existing_dir)
    tracker.claim(existing_dir / "made").make_folder()
    tracker.release(existing_dir)
    tracker.release(existing_dir / "made")
    assert existing_dir.exists() and not existing_dir.names()


def test_work_folder_uses_session_checkpoint_dir(spark, tmp_path):
    new_work_folder(spark, "first")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with temporary_settings(spark, allow_core_confs):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_work_folder(spark, "job").startswith(f"{tmp_path}/job-")


def test_backfill_overwrites_history_and_quarantine(spark, tmp_path):
    rows = [
        make_answer(1, 0),
        make_answer(2, 0, event_id=None),
        make_answer(3, 0) | {"mtime": None},
    ]
    data_dir = write_tables(tmp_path, rsvps=rows)
    output_path = str(tmp_path / "output")
    for _ in range(2):
        trend_scores_backfill(spark, data_dir, output=output_path)
    assert VersionedTable(spark, f"{output_path}/history").read().count() == 1
    quarantined_df = (
        VersionedTable(spark, f"{output_path}/quarantine")
        .read()
        .select("message_id", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (2, "missing_event_id"),
        (3, "missing_mtime"),
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (trend_table_upsert, scores_sql.UPSERTED_SCORES),
        (event_catalog_upsert, archive_sql.EVENT_CATALOG),
    ],
    ids=["scores", "catalog"],
)
def test_incremental_run_merges_only_new_rows(
    spark, awkward_dir, tmp_path, job, statement
):
    # The cutoff falls in the middle of a batch.
    initial_rows = [
        r
        for r in plain.read_table(awkward_dir, "rsvps")
        if r["arrived_at"] < at(1_204_000)
    ]
    saved_scores = plain.read_table(awkward_dir, "saved_scores")
    output_path = str(tmp_path / "output")
    job(
        spark,
        write_tables(tmp_path, rsvps=initial_rows, saved_scores=saved_scores),
        output=output_path,
    )
    for _ in range(2):
        assert_same_rows(
            job(spark, awkward_dir, output=output_path), run_sql(awkward_dir, statement)
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (trend_table_upsert, scores_sql.UPSERTED_SCORES),
        (event_catalog_upsert, archive_sql.EVENT_CATALOG),
    ],
    ids=["scores", "catalog"],
)
def test_incremental_run_merges_rows_with_equal_or_earlier_timestamps(
    spark, awkward_dir, tmp_path, job, statement
):
    rows, saved_scores = (
        plain.read_table(awkward_dir, name) for name in ("rsvps", "saved_scores")
    )
    tied_row = make_answer(9999, 0, "tied") | {
        "arrived_at": max(row["arrived_at"] for row in rows[::2])
    }
    for run_no, input_rows in enumerate([rows[::2], [*rows, tied_row]]):
        (run_dir := tmp_path / str(run_no)).mkdir()
        data_dir = write_tables(run_dir, rsvps=input_rows, saved_scores=saved_scores)
        result_df = job(spark, data_dir, output=str(tmp_path / "output"))
    assert_same_rows(result_df, run_sql(data_dir, statement))


def test_logged_but_unapplied_increment_is_replayed(spark, tmp_path):
    df = spark.range(10).selectExpr("timestamp_seconds(id) AS arrived_at")
    increment_log = IncrementLog(spark, str(tmp_path))
    next(increment_log.increments(df, None))
    sizes = {
        increment_no: increment_df.count()
        for increment_no, increment_df in increment_log.increments(df, None)
    }
    assert sizes == {0: 5, 1: 3, 2: 2} and not list(increment_log.increments(df, 2))


def test_small_upserts_neither_rewrite_nor_scan_a_large_table(spark, tmp_path, capsys):
    table = make_keyed_table(spark, tmp_path, most_parts=3, keys=["id"])
    table.upsert(0, values(spark, 0, 50_000, 0))
    for increment_no in range(1, 7):
        table.upsert(
            increment_no, values(spark, increment_no, increment_no + 2, increment_no)
        )
    assert SharedPath(spark, str(tmp_path)).numbers("whole") == [0]
    filtered_df = table.read(spark.range(0, 10, 3))
    assert dict(filtered_df.collect()) == {0: 0, 3: 3, 6: 6, 9: 0}
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(_shard" in capsys.readouterr().out


@pytest.mark.parametrize("count", [4, 25])
def test_slices_are_bounded_and_balanced_with_outlier_timestamp(
    spark, monkeypatch, count
):
    monkeypatch.setattr(
        slices, "ROWS_PER_CORE", 250 / spark.sparkContext.defaultParallelism
    )
    df = spark.range(250 * count).selectExpr(
        "timestamp_seconds(if(id = 0, -1e9, id)) arrived_at"
    )
    sizes = df.groupBy(slices.RangeSlices.of(df).slice_no()).count().collect()
    assert len(sizes) == count and all(240 < size < 260 for _, size in sizes)


def test_scratch_tables_context_removes_only_its_own_tables(spark):
    def create_table():
        return SharedPath(spark, materialize_as_table(spark.range(3)).inputFiles()[0])

    existing_file = create_table()
    with scratch_tables():
        outer_file = create_table()
        with pytest.raises(KeyError), scratch_tables():
            inner_file = create_table()
            raise KeyError
        assert outer_file.exists() and not inner_file.exists()
    assert (
        existing_file.exists() and create_table().exists() and not outer_file.exists()
    )
