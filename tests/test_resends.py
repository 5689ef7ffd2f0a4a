"""Tests for the state that resend deduplication keeps between triggers."""

from pyspark.sql import DataFrameWriter

from groundswell.streaming.archive import deduplicate_resends
from tests.support.feeding import Feed
from tests.support.samples import make_answer


def make_message(message_id, minute, **fields):
    """Build a synthetic message that carries the same RSVP unless `fields` overrides it."""
    return (
        make_answer(message_id, minute * 60_000) | {"rsvp_id": 1, "mtime": 0} | fields
    )


def collect_deduplicated_ids(feed, *batches):
    with feed.job() as job:
        deduplicated = deduplicate_resends(feed.rows, feed.output, job)
        for rows in batches:
            feed.land(*rows)
            job.catch_up()
    return sorted(row.message_id for row in deduplicated.read().collect())


def test_writing_dedup_state_does_not_rescan_previous_state(
    spark, tmp_path, monkeypatch
):
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer, path):
        if "/sendings/" in path:
            scanned_files.append(writer._df.inputFiles())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    assert collect_deduplicated_ids(
        Feed(spark, tmp_path), [make_message(1, 0)], [make_message(2, 5)]
    ) == [1]
    assert scanned_files == [[], []]


def test_dedup_state_survives_empty_and_unrelated_triggers_with_nulls_and_duplicates(
    spark, tmp_path
):
    first_batch = [
        make_message(1, 0),
        make_message(2, 1, response=None),
        make_message(3, 2, rsvp_id=None),
        make_message(4, 2, mtime=None),
    ]
    unrelated_batch = [
        make_message(5, 3, rsvp_id=None),
        make_message(6, 3, mtime=None),
        make_message(7, 4, rsvp_id=2),
    ]
    duplicate_batch = [
        *first_batch[2:],
        make_message(8, 10),
        make_message(9, 11, response=None),
    ]
    last_batch = [
        make_message(10, 20),
        make_message(11, 22, response=None),
        make_message(12, 22, response=""),
    ]
    message_ids = collect_deduplicated_ids(
        Feed(spark, tmp_path),
        first_batch * 2,
        [],
        unrelated_batch,
        duplicate_batch,
        last_batch,
    )
    assert message_ids == [1, 2, 3, 4, 5, 6, 7, 11, 12]
    state_rows = spark.read.parquet(f"{tmp_path}/checkpoint/sendings/whole=4").collect()
    assert sorted(str(row.response) for row in state_rows) == ["", "None", "yes"]
