"""End-to-end CLI tests on a synthetic feed, from input files to written and printed output."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from groundswell import cli
from groundswell.schema import FEED_CHUNKS, MESSAGES
from groundswell.session import temporary_settings
from groundswell.sinks.tables import VersionedTable, write_once
from groundswell.sources.broker import Broker, from_broker_rows, to_broker_rows
from groundswell.sources.replay import LOCAL_CHECKPOINT_SETTINGS
from groundswell.storage import SharedPath
from tests.support import plain
from tests.support.compare import read_printed_rows
from tests.support.feeding import Feed
from tests.support.samples import make_answer, at, write_tables

LONG_TOPIC = "A topic whose name is too long for a console that cuts values short"
ANSWERS = [make_answer(n, n, topics=[LONG_TOPIC]) for n in range(3)] + [
    make_answer(3, 3, response="no")
]
RECORDS = [
    plain.archived_record(dict.fromkeys(["visibility"]) | row) for row in ANSWERS
]


@pytest.fixture
def stream(spark, tmp_path):
    """Run a streaming command to completion in its own directories and return the output path."""

    def run(*args, name="job"):
        output = tmp_path / f"{name}-output"
        checkpoint = tmp_path / f"{name}-checkpoint"
        options = ["--output", output, "--checkpoint", checkpoint, "--until", "drained"]
        cli.main([str(arg) for arg in (*args, *options, "--trigger-seconds", 0)])
        return output

    with temporary_settings(spark, LOCAL_CHECKPOINT_SETTINGS):
        yield run


@pytest.fixture
def log(spark, tmp_path):
    feed = Feed(spark, tmp_path, MESSAGES)
    feed.land(
        *(
            {"partition_no": 0, "offset_no": n, "arrived_at": at(n), "payload": payload}
            for n, payload in enumerate([*map(plain.to_avro, RECORDS), b"not a record"])
        )
    )
    return feed.source


def read_stored_rows(spark, path, *columns):
    return [
        tuple(row) for row in spark.read.parquet(str(path)).select(*columns).collect()
    ]


def test_duplicate_lines_get_unique_offsets_and_are_all_printed(
    spark, stream, tmp_path, capsys
):
    (tmp_path / "feed").mkdir()
    ids = [n % 7 for n in range(60)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / "feed" / name).write_text(
            "\n".join(f'{{"rsvp_id": {n}}}' for n in ids)
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        log = stream(
            "publish", "--source", tmp_path / "feed", "--format", "text", "--console"
        )
    messages = sorted(
        read_stored_rows(spark, log, "partition_no", "offset_no", "payload")
    )
    assert len({message[:2] for message in messages}) == len(messages)
    assert [plain.from_avro(payload)["rsvp_id"] for *_, payload in messages] == ids * 2
    assert sorted(record["rsvp_id"] for record in read_printed_rows(capsys)) == sorted(
        ids * 2
    )


def test_tail_runs_from_latest_offsets_until_stopped(spark, log, tmp_path, capsys):
    output = tmp_path / "output"
    checkpoint = tmp_path / "checkpoint"
    options = [
        "--source",
        log,
        "--output",
        output,
        "--checkpoint",
        checkpoint,
        "--trigger-seconds",
        1,
    ]

    def wait_for_commit(batch_id):
        while not (
            (checkpoint / f"deliver/commits/{batch_id}").exists() or future.done()
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            cli.tail, spark, cli.build_parser().parse_args(["tail", *map(str, options)])
        )
        wait_for_commit(0)
        new_df = spark.read.parquet(str(log)).withColumn(
            "offset_no", F.col("offset_no") + 2
        )
        write_once(new_df, SharedPath(spark, str(log)) / "later")
        wait_for_commit(1)
        assert not future.done()
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert sorted(read_stored_rows(spark, output, "offset_no", "started_after")) == [
        (5, 4),
        (6, 4),
    ]
    assert [record["rsvp_id"] for record in read_printed_rows(capsys)] == [3]


def test_watch_scores_published_chunks(spark, stream, tmp_path):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    data = json.dumps(RECORDS).encode()
    feed.land(
        *(
            {
                "connection_id": 1,
                "chunk_no": n,
                "arrived_at": at(n),
                "body": data[n : n + 100],
            }
            for n in range(0, len(data), 100)
        )
    )
    log = stream("publish", "--source", feed.source, "--console", name="publish")
    output = stream("watch", "--source", log, name="watch")
    assert read_stored_rows(spark, output, "topic_names", "score", "yes_count") == [
        ([LONG_TOPIC], 1.5, 3)
    ]


def test_snapshot_bootstraps_next_deployment(spark, stream, log, tmp_path):
    first_output = stream("score", "--source", log, name="first")
    assert read_stored_rows(
        spark, first_output / "quarantine", "offset_no", "reason"
    ) == [(4, "invalid_payload")]
    snapshot = str(tmp_path / "saved")
    for _ in range(2):
        cli.main(
            [
                "snapshot",
                "--checkpoint",
                f"{tmp_path}/first-checkpoint",
                "--output",
                snapshot,
            ]
        )
    second_output = stream(
        "score", "--source", log, "--saved-scores", snapshot, "--weight", 1
    )
    assert read_stored_rows(spark, second_output / "scores", "score", "yes_count") == [
        (4.5, 6)
    ]


def test_board_builds_leaderboard_from_log(spark, stream, log, capsys):
    output = stream("board", "topics", "--source", log, "--size", 1, "--console")
    assert read_stored_rows(spark, output, "place", "topic", "topic_score") == [
        (1, LONG_TOPIC, 1.5)
    ]
    assert [row["topic"] for row in read_printed_rows(capsys)] == [LONG_TOPIC]


def test_batch_and_streaming_jobs_read_ingested_archive(spark, stream, log, tmp_path):
    data_dir = stream("ingest", "--source", log, name="ingest")
    cli.main(
        ["backfill", "--data-dir", str(data_dir), "--output", f"{tmp_path}/backfill"]
    )
    assert read_stored_rows(
        spark, tmp_path / "backfill/history", "topics", "score"
    ) == [(LONG_TOPIC, 1.5)]
    deduped_dir = stream(
        "dedupe", "--source", data_dir / "rsvps.parquet", name="dedupe"
    )
    counts_dir = stream("follow", "headcounts", "--source", deduped_dir, name="follow")
    cli.main(
        [
            "export",
            "headcounts",
            "--source",
            str(counts_dir),
            "--output",
            f"{tmp_path}/export",
        ]
    )
    assert read_stored_rows(
        spark, tmp_path / "export", "yes_members", "no_members"
    ) == [(3, 1)]


def test_dump_writes_decoded_log_records(spark, log, tmp_path):
    cli.main(["dump", "--source", str(log), "--output", str(tmp_path / "dump")])
    assert sorted(read_stored_rows(spark, tmp_path / "dump", "rsvp_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_batch_jobs_apply_cli_options(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, rsvps=ANSWERS)
    output = str(tmp_path / "output")
    scoring_options = [
        "--batch-ms",
        "1",
        "--period-ms",
        "1",
        "--decay",
        "0.75",
        "--weight",
        "16",
    ]
    cli.main(["backfill", "--data-dir", data_dir, "--output", output, *scoring_options])
    history_df = VersionedTable(spark, f"{output}/history").read()
    assert sorted(row.score for row in history_df.collect()) == [16, 20, 21]
    cli.main(["run", "event_batch_rollup", "--data-dir", data_dir])
    assert LONG_TOPIC in capsys.readouterr().out


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}\n    " in help_text for name in cli.get_batch_jobs())


def test_broker_rows_convert_to_and_from_log_schema(spark):
    broker_df = spark.sql(
        "SELECT X'6B' AS key, X'00' AS value, 1 AS partition, 2L AS offset, now() AS timestamp"
    )
    messages_df = from_broker_rows(broker_df)
    assert messages_df.schema.toNullable() == MESSAGES
    assert to_broker_rows(messages_df).first().asDict() == {"key": "k", "value": b"\0"}
    assert Broker("broker.example:9092").read_options("latest", 500) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "rsvp_events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
