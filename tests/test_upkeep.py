"""Tests for score history repair and archive compaction."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from groundswell.plans.archive.upkeep import archive_compaction
from groundswell.plans.archive.views import yes_short_records
from groundswell.plans.scores import repair
from groundswell.schema import RSVPS
from groundswell.sinks import compacted_archive
from groundswell.sinks.compacted_archive import CompactedArchive
from groundswell.sinks.tables import VersionedTable
from groundswell.sources.tables import load_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import parametrize_jobs
from tests.support.samples import make_answer, write_tables


def expected_repaired_history(data_dir):
    original_records, recovered_records = [], []
    for line in plain.read_table(data_dir, "feed_lines"):
        record, reason = plain.from_json(line["body"])
        rejected_body = line["body"].encode() if reason else b""
        parsed_records = (
            plain.from_json(rejected_body[start:end].decode())[0]
            for start, end in plain.frame(rejected_body)[0]
        )
        original_records.append((line["arrived_at"], record))
        recovered_records += [
            (line["arrived_at"], r)
            for r in parsed_records
            if plain.field(r, "rsvp_id") is not None
        ]
    original_history = {
        (row["event_id"], row["batch_no"]): row
        for row in plain.compute_score_history(original_records)
    }
    for row in plain.compute_score_history(original_records + recovered_records):
        del row["topics"]
        if original_row := original_history.get((row["event_id"], row["batch_no"])):
            outcome = (
                "kept" if original_row["yes_count"] == row["yes_count"] else "updated"
            )
            yield row | {"old_score": original_row["score"], "outcome": outcome}
        else:
            yield row | {"old_score": None, "outcome": "inserted"}


@parametrize_jobs(
    repair.score_history_repair, on=["shared", "large", "awkward", "empty"]
)
def test_repaired_history_includes_recovered_answers(result, data_dir):
    assert_same_rows(result, list(expected_repaired_history(data_dir)))


def test_repair_rewrites_only_affected_events_and_is_idempotent(
    spark, shared_dir, tmp_path, monkeypatch
):
    expected = list(expected_repaired_history(shared_dir))
    history_path = tmp_path / "history"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut short"):
        patch.setattr(
            repair, "_rescored", lambda df, *_: df.filter("raise_error('cut short')")
        )
        repair.score_history_repair(spark, shared_dir, output=str(tmp_path))
    assert pq.read_table(history_path).num_rows == sum(
        row["outcome"] != "inserted" for row in expected
    )
    for _ in range(2):
        assert_same_rows(
            repair.score_history_repair(spark, shared_dir, output=str(tmp_path)),
            expected,
        )
    (changes_path,) = history_path.glob("changes=*")
    affected_event_ids = {
        row["event_id"] for row in expected if row["outcome"] != "kept"
    }
    assert (
        set(pq.read_table(changes_path)["event_id"].to_pylist()) == affected_event_ids
    )


def get_hour_partition(row):
    if row["mtime"] is None or row["mtime"] < 0:
        return "unknown"
    return f"{plain.EPOCH + timedelta(milliseconds=row['mtime']):%Y-%m-%d %H}"


def file_order(row):
    event_id = plain.field(row, "event.event_id")
    return (
        event_id is not None,
        (event_id or "").encode(),
        row["arrived_at"],
        row["message_id"],
    )


@parametrize_jobs(archive_compaction, on=["shared", "awkward", "empty"])
def test_compacted_archive_contains_each_message_once(result, data_dir):
    expected = {
        row["message_id"]: {
            "folder": get_hour_partition(row),
            "event_id": plain.field(row, "event.event_id"),
        }
        | {
            name: row[name]
            for name in ("message_id", "arrived_at", "rsvp_id", "response", "mtime")
        }
        | {"file_no": 1}
        for row in plain.read_table(data_dir, "rsvps")
    }
    assert_same_rows(result, list(expected.values()))


def test_compacted_files_are_complete_size_limited_and_ordered(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(compacted_archive, "FILE_ROWS", 200)
    archive_compaction(spark, awkward_dir, str(tmp_path))
    archive_df = CompactedArchive(spark, str(tmp_path)).read()
    file_nos_by_partition = defaultdict(list)
    assert_same_rows(
        archive_df.select(*RSVPS.names),
        load_table(spark, awkward_dir, "rsvps").distinct(),
    )
    for row in sorted(collect_rows(archive_df), key=file_order):
        file_nos_by_partition[row["folder"]].append(row["file_no"])
    assert all(
        file_nos == [n // 200 + 1 for n in range(len(file_nos))]
        for file_nos in file_nos_by_partition.values()
    )
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == sum(map(max, file_nos_by_partition.values()))
        > len(file_nos_by_partition)
    )


def test_failed_compaction_is_not_committed_and_retry_skips_unchanged_partitions(
    spark, tmp_path_factory, monkeypatch
):
    rows = [make_answer(1, 0), make_answer(2, 3_600_000), make_answer(3, 3_600_001)]
    initial_dir, full_dir = (
        write_tables(tmp_path_factory.mktemp("landed"), rsvps=r)
        for r in (rows[:2], rows)
    )
    output_path = str(tmp_path_factory.mktemp("archive"))
    original_file_numbers = compacted_archive._file_numbers
    archive_compaction(spark, initial_dir, output_path)
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="message 2"):
        patch.setattr(
            compacted_archive,
            "_file_numbers",
            lambda df: original_file_numbers(df).filter("message_id != 2"),
        )
        archive_compaction(spark, full_dir, output_path)
    file_nos_df = (
        CompactedArchive(spark, output_path).read().select("message_id", "file_no")
    )
    assert sorted(file_nos_df.collect()) == [(1, 1), (2, 1), (3, None)]
    file_nos_df = archive_compaction(spark, full_dir, output_path).select(
        "message_id", "file_no"
    )
    assert sorted(file_nos_df.collect()) == [(1, 1), (2, 1), (3, 1)]
    writes_by_partition = Counter(
        partition.name
        for partition in Path(output_path).glob("compacted/part=*/*/hour=*")
    )
    assert writes_by_partition == {"hour=23": 1, "hour=0": 2}


def test_yes_answers_missing_short_record_fields_are_quarantined(spark, tmp_path):
    rows = [
        make_answer(1, 0),
        make_answer(2, 0, None),
        make_answer(3, 0) | {"mtime": None},
        make_answer(4, 0, None, 0, "no"),
    ]
    yes_short_records(
        spark, write_tables(tmp_path, rsvps=rows), str(tmp_path / "output")
    )
    quarantine = VersionedTable(spark, f"{tmp_path}/output/quarantine")
    quarantined_df = quarantine.read().select("message_id", "reason")
    assert sorted(quarantined_df.collect()) == [
        (2, "missing_event_id"),
        (3, "missing_mtime"),
    ]


def test_compaction_shuffles_full_records_once_and_writes_sorted_files(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(compacted_archive, "FILE_ROWS", 70)
    archive = CompactedArchive(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    archive.catch_up(load_table(spark, awkward_dir, "rsvps"))

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    archive.compact()
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in node and "venue" in node for node in plan_nodes) == 1
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert max(map(len, rows_per_file)) == 70
    assert all(
        keys == sorted(keys)
        for keys in (list(map(file_order, rows)) for rows in rows_per_file)
    )
