"""Test the message log jobs against a reference Avro decoder."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from zlib import crc32

import pytest
from groundswell.plans.log import messages, monitoring
from groundswell.plans.scores import streams
from groundswell.schema import MESSAGES, POLLED_MESSAGES
from groundswell.sources.replay import SUBSCRIBED_AT
from groundswell.streaming.pacing import score_with_partition_alignment
from groundswell.streaming.tailing import deliver_messages, subscribe_from_latest
from tests.support import plain
from tests.support.compare import assert_same_rows, read_printed_rows, collect_rows
from tests.support.feeding import Feed
from tests.support.jobs import parametrize_jobs
from tests.support.samples import at, write_tables

BATCH_INTERVAL = timedelta(seconds=10)


def read_decoded_log(data_dir):
    """Return messages in arrival order, each with its decoded `record` (None if invalid)."""
    log = plain.read_table(data_dir, "rsvp_messages")
    log.sort(key=lambda row: (row["arrived_at"], row["partition_no"], row["offset_no"]))
    return [row | {"record": plain.from_avro(row["payload"])} for row in log]


def address(message):
    return {"partition_no": message["partition_no"], "offset_no": message["offset_no"]}


def expected_scores(data_dir):
    return list(
        plain.compute_score_history(
            (m["arrived_at"], m["record"]) for m in read_decoded_log(data_dir)
        )
    )


@parametrize_jobs(messages.message_log_replay)
def test_replay_flattens_every_valid_record(result, data_dir):
    expected = [
        address(m) | plain.flat(m["record"])
        for m in read_decoded_log(data_dir)
        if m["record"]
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(messages.message_log_resume)
def test_resume_delivers_messages_after_committed_offsets_once(
    spark, job, data_dir, tmp_path
):
    commits = sorted(
        (row["stored_at"], row["offset_no"], row["partition_no"])
        for row in plain.read_table(data_dir, "stored_offsets")
        if row["consumer_name"] == "trend_scorer" and row["offset_no"] is not None
    )
    committed_offsets = {
        partition_no: offset_no for _, offset_no, partition_no in commits
    }
    expected = [
        address(m)
        | {
            "resumed_after": committed_offsets.get(m["partition_no"]),
            "is_valid": m["record"] is not None,
        }
        | {
            name: plain.field(m["record"], name)
            for name in ("rsvp_id", "response", "mtime")
        }
        | {"event_id": plain.field(m["record"], "event.event_id")}
        for m in read_decoded_log(data_dir)
        if m["offset_no"] > committed_offsets.get(m["partition_no"], -(2**63))
    ]
    assert_same_rows(job(spark, data_dir, output=str(tmp_path)), expected)
    assert job(spark, data_dir, output=str(tmp_path)).isEmpty()


@parametrize_jobs(messages.archive_ingest_stream)
def test_ingest_routes_every_message_to_its_folder(result, data_dir):
    records_by_folder = defaultdict(list)
    for message in read_decoded_log(data_dir):
        mtime = plain.field(message, "record.mtime")
        folder = "unknown" if message["record"] else "quarantine"
        if mtime is not None and mtime >= 0:
            folder = f"{plain.EPOCH + timedelta(milliseconds=mtime):%Y-%m-%d %H}"
        records_by_folder[folder].append(message["record"])
    expected = [
        {
            "folder": folder,
            "message_count": len(records),
            "yes_rows": sum(
                plain.field(record, "response") == "yes" for record in records
            ),
            "event_count": len(
                {plain.field(r, "event.event_id") for r in records} - {None}
            ),
        }
        for folder, records in records_by_folder.items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(monitoring.message_log_audit)
def test_audit_reports_per_partition_metrics(result, data_dir):
    partitions = defaultdict(list)
    for message in sorted(
        read_decoded_log(data_dir), key=lambda message: message["offset_no"]
    ):
        partitions[message["partition_no"]].append(message)
    expected = []
    for partition_no, log in partitions.items():
        keys = [m["message_key"] for m in log if m["message_key"] is not None]
        expected.append(
            {
                "partition_no": partition_no,
                "message_count": len(log),
                "first_offset": log[0]["offset_no"],
                "last_offset": log[-1]["offset_no"],
                "gap_count": sum(
                    b["offset_no"] - a["offset_no"] > 1 for a, b in pairwise(log)
                ),
                "backward_count": sum(
                    b["arrived_at"] < a["arrived_at"] for a, b in pairwise(log)
                ),
                "retry_count": len(keys) - len(set(keys)),
                "invalid_count": sum(m["record"] is None for m in log),
                "payload_bytes": sum(len(m["payload"] or b"") for m in log),
            }
        )
    assert_same_rows(result, expected)


def test_invalid_messages_are_recovered(spark, tmp_path):
    # All payloads, valid and corrupt, are synthetic test data.
    record = {"rsvp_id": 7, "response": "yes", "mtime": 5, "event": {"event_id": "é"}}
    avro_bytes = plain.to_avro(record)
    json_bytes = json.dumps(record).encode()
    format_by_payload = {
        avro_bytes: None,
        b"\0\0\0\0\7" + avro_bytes: "registry_header",
        b"\xc3\x01" + bytes(range(8)) + avro_bytes: "single_object_header",
        json_bytes: "json",
        None: "empty",
        b"": "empty",
        **dict.fromkeys(
            [avro_bytes[:-1], json_bytes[:-1], b"\0\0\0\0\7", b"\xff"], "unreadable"
        ),
    }
    log = [
        {
            "partition_no": 0,
            "offset_no": offset_no,
            "arrived_at": at(0),
            "payload": payload,
        }
        for offset_no, payload in enumerate(format_by_payload)
    ]
    fields = {"rsvp_id": 7, "event_id": "é", "response": "yes", "mtime": 5}
    expected = [
        address(message)
        | {"payload_format": payload_format}
        | (
            dict.fromkeys(fields)
            if payload_format in ("empty", "unreadable")
            else fields
        )
        for message, payload_format in zip(log, format_by_payload.values())
        if payload_format
    ]
    recovered_df = messages.recover_invalid_messages(
        spark, write_tables(tmp_path, rsvp_messages=log)
    )
    assert_same_rows(recovered_df, expected)


@parametrize_jobs(monitoring.message_key_balance)
def test_key_balance_reports_partition_skew(result, data_dir):
    log, expected = read_decoded_log(data_dir), []
    for path in (
        "message_key",
        *(f"record.{path}" for path in monitoring.CANDIDATE_KEYS),
    ):
        keys = [plain.field(message, path) for message in log]
        partition_sizes = Counter(
            (message["offset_no"] if key is None else crc32(str(key).encode())) % 64
            for message, key in zip(log, keys)
        )
        expected.append(
            {
                "key_field": path.rpartition(".")[2],
                "keyless_messages": keys.count(None),
                "idle_partitions": 64 - len(partition_sizes),
                "busiest_load": max(partition_sizes.values()),
                "imbalance": max(partition_sizes.values()) * 64 / len(log),
            }
        )
    assert_same_rows(result, expected)


@parametrize_jobs(streams.trend_scores_stream)
def test_stream_scores_match_reference(result, data_dir):
    assert_same_rows(result, expected_scores(data_dir))


def paced(data_dir, idle_polls=12):
    """Yield polled messages with `record`, `own_batch` and the partition-aligned `batch_no`."""
    polls = defaultdict(list)
    max_batches = {}
    last_polls = {}
    watermark = -(2**63)
    for message in plain.read_table(data_dir, "polled_messages"):
        polls[message["poll_no"]].append(message)
    for poll_no, polled_messages in sorted(polls.items()):
        for message in polled_messages:
            batch = (message["arrived_at"] - plain.EPOCH) // BATCH_INTERVAL
            partition_no = message["partition_no"]
            max_batches[partition_no] = max(batch, max_batches.get(partition_no, batch))
            last_polls[partition_no] = poll_no
            record = plain.from_avro(message["payload"])
            yield message | {
                "record": record,
                "own_batch": batch,
                "batch_no": max(batch, watermark),
            }
        active_batches = (
            max_batches[p]
            for p, last_poll in last_polls.items()
            if poll_no - last_poll < idle_polls
        )
        watermark = max(watermark, min(active_batches))


def expected_rate_limited_scores(log):
    arrivals = [
        (plain.EPOCH + m["batch_no"] * BATCH_INTERVAL, m["record"]) for m in log
    ]
    scorable = (
        m
        for m, arrival in zip(log, arrivals)
        if any(plain.compute_score_history([arrival]))
    )
    late_messages = [m for m in scorable if m["own_batch"] < m["batch_no"]]
    late_counts = Counter(
        (m["record"]["event"]["event_id"], m["batch_no"]) for m in late_messages
    )
    scores = list(plain.compute_score_history(arrivals))
    for row in scores:
        row["moved_rows"] = late_counts[row["event_id"], row["batch_no"]]
        del row["topics"]
    return scores, [
        address(m) | {n: m[n] for n in ("own_batch", "batch_no")} for m in late_messages
    ]


@parametrize_jobs(streams.trend_scores_disordered_stream)
def test_out_of_order_scoring_aligns_to_slowest_partition(result, data_dir):
    scores, late_messages = expected_rate_limited_scores(list(paced(data_dir)))
    assert late_messages
    assert_same_rows(result, scores)


def test_partition_alignment_handles_restarts_and_mid_poll_trigger_boundaries(
    spark, awkward_dir, tmp_path
):
    feed = Feed(spark, tmp_path, POLLED_MESSAGES)
    log = list(paced(awkward_dir, idle_polls=3))
    split_points = [
        n for n in range(1, len(log)) if log[n - 1]["poll_no"] == log[n]["poll_no"]
    ][200::250]
    output_counts = []
    for start, end in pairwise([0, *split_points, len(log)]):
        feed.land(*log[start:end])
        with feed.job() as job:
            output = score_with_partition_alignment(
                feed.rows, feed.output, job, idle_polls=3
            )
            job.drain() if end == len(log) else job.catch_up()
        output_counts.append(output.read().count())
    scores, late_messages = expected_rate_limited_scores(log)
    assert 0 < output_counts[0] < output_counts[1] < len(scores)
    assert_same_rows(output.read().select(*scores[0]), scores)
    assert_same_rows(
        spark.read.parquet(f"{feed.output}/moved").drop("part"), late_messages
    )
    invalid_df = spark.read.parquet(f"{feed.output}/quarantine").filter(
        "reason = 'invalid_payload'"
    )
    assert invalid_df.count() == sum(message["record"] is None for message in log)


def read_messages_from_timestamp(data_dir, start_time):
    """Seek each partition to `start_time` and yield its messages with the last skipped offset."""
    last_skipped_offsets = {}
    started_partitions = set()
    for message in sorted(
        read_decoded_log(data_dir), key=lambda message: message["offset_no"]
    ):
        if message["arrived_at"] >= start_time:
            started_partitions.add(message["partition_no"])
        if message["partition_no"] in started_partitions:
            yield message | {
                "started_after": last_skipped_offsets.get(message["partition_no"])
            }
        else:
            last_skipped_offsets[message["partition_no"]] = message["offset_no"]


@parametrize_jobs(messages.message_log_tail_stream)
def test_tailing_skips_the_backlog_and_prints_every_record(
    spark, job, data_dir, capsys
):
    rows = collect_rows(
        job(spark, data_dir, subscribed_at=at(2_000_000), trigger_seconds=0.5)
    )
    log = list(read_messages_from_timestamp(data_dir, at(2_000_000)))
    triggers = sorted(
        (row["partition_no"], row["offset_no"], row.pop("trigger_no")) for row in rows
    )
    assert all(a[2] <= b[2] for a, b in pairwise(triggers) if a[0] == b[0])
    expected = [
        address(m)
        | {"started_after": m["started_after"], "is_valid": m["record"] is not None}
        | {
            name: plain.field(m["record"], name)
            for name in ("rsvp_id", "response", "mtime")
        }
        | {"event_id": plain.field(m["record"], "event.event_id")}
        for m in log
    ]
    assert (
        20 < len(log) < len(read_decoded_log(data_dir))
        and len({t for *_, t in triggers}) > 1
    )
    assert_same_rows(rows, expected)
    records = [m["record"] for m in log if m["record"]]
    assert sorted(map(plain.to_avro, read_printed_rows(capsys))) == sorted(
        map(plain.to_avro, records)
    )


def test_restarted_tail_delivers_messages_received_during_downtime(spark, tmp_path):
    feed = Feed(spark, tmp_path, MESSAGES)
    for offset_no in range(3):
        feed.land({"partition_no": 0, "offset_no": offset_no, "arrived_at": at(0)})
        with feed.job() as job:
            output = deliver_messages(
                subscribe_from_latest(str(feed.source), job), feed.output, job
            )
            job.catch_up()
            assert job.keeps_running(0)
    offsets_df = output.read().select("offset_no", "started_after")
    assert sorted(offsets_df.collect()) == [(1, 0), (2, 0)]


def test_live_console_scores_and_prints_each_processing_time_trigger(
    spark, shared_dir, capsys
):
    scores_df = streams.live_broker_trend_console(spark, shared_dir)
    emitted = collect_rows(scores_df.orderBy("emitted_at"))
    states = {}
    for row in emitted:
        score, prev_mtime, count = states.get(
            row["event_id"], (0.0, row["last_mtime"], 0)
        )
        decayed = score * 0.5 ** int((row["last_mtime"] - prev_mtime) / 10_000)
        assert row["score"] == pytest.approx(decayed + (row["yes_count"] - count) / 2)
        states[row["event_id"]] = row["score"], row["last_mtime"], row["yes_count"]
    arrivals = (
        (m["arrived_at"], m["record"])
        for m in read_messages_from_timestamp(shared_dir, SUBSCRIBED_AT)
    )
    expected_counts = {
        row["event_id"]: row["yes_count"]
        for row in plain.compute_score_history(arrivals)
    }
    assert {
        event_id: count for event_id, (*_, count) in states.items()
    } == expected_counts
    trigger_times = sorted({row["emitted_at"] for row in emitted})
    assert [
        round((b - a).total_seconds() / 10) > 0 for a, b in pairwise(trigger_times)
    ] == [True, True]
    printed = sorted(
        (line["event_id"], line["yes_count"], line["score"])
        for line in read_printed_rows(capsys)
    )
    assert printed == sorted(
        (row["event_id"], row["yes_count"], row["score"]) for row in emitted
    )
    assert len(printed) > 20 * len(trigger_times)


@parametrize_jobs(
    messages.message_log_resume,
    messages.encode_avro_messages,
    messages.archive_ingest_stream,
    messages.recover_invalid_messages,
    monitoring.message_log_audit,
    monitoring.message_key_balance,
    streams.trend_scores_stream,
    streams.trend_scores_disordered_stream,
    streams.live_broker_trend_console,
    messages.message_log_tail_stream,
    on=["empty"],
)
def test_handles_empty_log(result):
    assert result == []
