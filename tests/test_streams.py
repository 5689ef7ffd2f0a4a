"""Tests for streaming behavior across triggers: buffering, output, state eviction and restarts."""

import math
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from groundswell.functions.decay import ScoreRule
from groundswell.operators.scoring import roll_up, compute_score_history
from groundswell.schema import FEED_CHUNKS, FEED_LINES, MESSAGES, SAVED_SCORES
from groundswell.sources.tables import load_answers
from groundswell.streaming import (
    archive,
    attendance,
    boards,
    producer,
    scoring,
    windows,
)
from groundswell.streaming.connections import IDLE_TIMEOUT_MS
from groundswell.streaming.job import StreamJob
from groundswell.streaming.state import read_states
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.feeding import Feed
from tests.support.samples import START_MS, make_answer, at, write_tables

FIRST_BATCH = START_MS // 10_000

# Hand-computed batches for one event: (row count, latest mtime, score, score with clamped time).
WORKED_EXAMPLE = [
    (2, 0, 1.0, 1.0),
    (1, 9_999, 1.5, 1.5),
    (4, 30_000, 2.375, 2.375),
    (1, 5_000, 10.0, 2.875),
    (1, -20_000_000, math.inf, 3.375),
    (1, 40_000, math.nan, 2.1875),
]


@pytest.fixture(autouse=True)
def few_recent_keys(monkeypatch):
    """Lower the recent-key limit so that even a few keys round-trip through the state store."""
    monkeypatch.setattr("groundswell.streaming.state.RECENT_KEYS", 1)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def read_emitted_rows(sink, *columns):
    """Return sorted tuples of the batch number, relative to the feed start, and `columns`."""
    rows = sink.read().collect()
    return sorted(
        (row.batch_no - FIRST_BATCH, *(row[column] for column in columns))
        for row in rows
    )


def run_once(job, feed, *rows):
    feed.land(*rows)
    job.catch_up()


@pytest.mark.parametrize("clamp", [False, True])
def test_streaming_and_batch_scores_match_worked_example(spark, feed, tmp_path, clamp):
    rule = ScoreRule(clamp=clamp)
    rows = [
        make_answer(10 * batch_no + n, 10_000 * batch_no + n, mtime=latest_mtime - n)
        for batch_no, (row_count, latest_mtime, _, _) in enumerate(WORKED_EXAMPLE)
        for n in range(row_count)
    ]
    with feed.job() as job:
        streamed_scores = scoring.score_events(feed.answers, feed.output, job, rule)
        for trigger_rows in (rows[:5], rows[5:]):
            run_once(job, feed, *trigger_rows)
        job.finish()
    answers_df = load_answers(spark, write_tables(tmp_path, rsvps=rows))
    expected = pytest.approx(
        [batch[2 + clamp] for batch in WORKED_EXAMPLE], rel=0, nan_ok=True
    )
    for scores_df in (
        streamed_scores.read(),
        compute_score_history(roll_up(answers_df, rule=rule), rule),
    ):
        assert [
            row.score for row in scores_df.orderBy("batch_no").collect()
        ] == expected


def test_batch_is_emitted_after_watermark_passes_it(feed):
    with feed.job(lateness_ms=5_000) as job:
        scores = scoring.score_events(feed.answers, feed.output, job)
        run_once(
            job,
            feed,
            make_answer(2, 2_000, topics=["second"]),
            make_answer(3, 14_999, "other"),
        )
        run_once(job, feed, make_answer(1, 1_000, topics=["first", None]))
        assert read_emitted_rows(scores) == []
        run_once(job, feed, make_answer(4, 15_000, "other"))
        assert read_emitted_rows(scores, "event_id", "score", "topic_names") == [
            (0, "e", 1, ["first", None])
        ]


def test_late_answer_is_counted_in_oldest_open_batch(feed):
    with feed.job() as job:
        scores = scoring.score_events(feed.answers, feed.output, job)
        run_once(job, feed, make_answer(1, 0), make_answer(2, 35_000, "other"))
        run_once(job, feed, make_answer(3, 1_000))
        job.finish()
    expected = [(0, "e", 1, 0), (3, "e", 2, 1), (3, "other", 1, 0)]
    assert read_emitted_rows(scores, "event_id", "yes_count", "moved_rows") == expected


def test_trigger_writes_only_updated_state(feed):
    def get_changelog_size(version):
        return sum(
            log.stat().st_size
            for log in Path(job.checkpoint).rglob(f"{version}.changelog")
        )

    with feed.job(idle_triggers=False) as job:
        scoring.score_events(feed.answers, feed.output, job)
        run_once(
            job,
            feed,
            *(make_answer(n, 0, str(n)) for n in range(3000)),
            make_answer(-1, 20_000),
        )
        for minute in (1, 2, 3):
            run_once(
                job, feed, *(make_answer(n, minute * 60_000, str(n)) for n in range(10))
            )
    assert (
        0 < get_changelog_size(4) < (get_changelog_size(1) + get_changelog_size(2)) / 10
    )


@pytest.mark.parametrize("start", [scoring.score_events, windows.count_event_minutes])
def test_drained_checkpoint_is_rejected(feed, start):
    output_paths = [feed.output, f"{feed.output}-late"][
        : 1 + (start is windows.count_event_minutes)
    ]
    with feed.job() as job:
        start(feed.answers, *output_paths, job)
        job.drain()
    with feed.job() as job, pytest.raises(ValueError, match="drained.*snapshot"):
        start(feed.answers, *output_paths, job)


def test_restarts_preserve_open_batches_and_apply_saved_scores_once(spark, feed):
    saved_df = spark.createDataFrame(
        [("e", None, 8.0, START_MS - 10_000, 5)], SAVED_SCORES
    )
    for run_no, saved_scores, rows in [
        (1, saved_df, [make_answer(1, 0)]),
        (2, saved_df, [make_answer(2, 1), make_answer(3, 10_001)]),
        (3, None, []),
    ]:
        with feed.job(state_buckets=run_no) as job:
            scores = scoring.score_events(
                feed.answers, feed.output, job, saved_scores=saved_scores, run_no=run_no
            )
            run_once(job, feed, *rows)
    assert read_emitted_rows(scores, "score", "yes_count", "run_no") == [(0, 5.0, 7, 2)]
    state_df = scoring.read_score_state(spark, job.checkpoint)
    assert state_df.schema == SAVED_SCORES and state_df.collect() == [
        ("e", [], 5.0, START_MS + 1, 7)
    ]


@pytest.mark.parametrize(
    "start", [scoring.score_lives, scoring.score_with_fading_state]
)
def test_idle_events_are_evicted_from_state_while_stream_runs(spark, feed, start):
    def read_state_keys(job):
        return [
            row.key for row in read_states(spark, f"{job.checkpoint}/scores").collect()
        ]

    with feed.job() as job:
        start(feed.answers, feed.output, job)
        run_once(job, feed, make_answer(1, 0, "silent"), make_answer(2, 20_000, "busy"))
        assert read_state_keys(job) == ["silent"]
        run_once(
            job, feed, make_answer(3, 300_000, "busy"), make_answer(4, 311_000, "busy")
        )
    assert read_state_keys(job) == ["busy"]


def test_minute_window_closes_after_grace_period_and_late_answers_go_to_late_output(
    spark, feed
):
    late_path = f"{feed.output}-late"
    with feed.job() as job:
        counts = windows.count_event_minutes(feed.answers, feed.output, late_path, job)
        run_once(
            job,
            feed,
            make_answer(1, 0),
            make_answer(2, 179_999, mtime=59_999, response="no"),
        )
        assert counts.read().isEmpty()
        run_once(job, feed, make_answer(3, 180_000, mtime=0), make_answer(4, 181_000))
    assert counts.read().drop("minute_start").collect() == [("e", 1, 1, 0)]
    assert [row.message_id for row in spark.read.parquet(late_path).collect()] == [3]
    assert (
        spark.read.format("statestore").load(f"{job.checkpoint}/minutes").count() == 1
    )


def test_on_time_answer_read_after_window_closes_goes_to_late_output(spark, feed):
    late_path = f"{feed.output}-late"
    with feed.job() as job:
        counts = windows.count_event_minutes(feed.answers, feed.output, late_path, job)
        run_once(job, feed, make_answer(1, 0), make_answer(2, 900_000))
        run_once(job, feed, make_answer(3, 1), make_answer(4, 800_000))
        job.finish()
    assert sorted(row.yes_rows for row in counts.read().collect()) == [1, 1, 1]
    assert spark.read.parquet(late_path).select("message_id", "reason").collect() == [
        (3, "read_late")
    ]


def test_sliding_window_counts_emit_only_changed_rows_per_trigger(spark, feed):
    with feed.job() as job:
        table = windows.count_topics_sliding(feed.answers, feed.output, job)
        run_once(job, feed, make_answer(1, 0, topics=["a", "b"]))
        assert [row.yes_rows for row in table.read().collect()] == [1] * 10
        run_once(job, feed, make_answer(2, 1, topics=["a"]))
    changes_df = spark.read.parquet(f"{feed.output}/changes=1").select(
        "topic", "yes_rows"
    )
    assert changes_df.collect() == [("a", 2)] * 5


def test_answers_without_a_version_are_quarantined(spark, feed):
    quarantine_path = f"{feed.output}-quarantine"
    with feed.job() as job:
        table = attendance.keep_current_rsvps(
            feed.answers, feed.output, quarantine_path, job
        )
        run_once(
            job,
            feed,
            make_answer(1, 0),
            make_answer(2, 0, rsvp_id=None),
            make_answer(3, 0) | {"mtime": None},
        )
    assert [row.message_id for row in table.read().collect()] == [1]
    assert sorted(
        row.message_id for row in spark.read.parquet(quarantine_path).collect()
    ) == [2, 3]


def message(offset_no, payload):
    metadata = {
        "partition_no": 7,
        "offset_no": offset_no,
        "arrived_at": at(offset_no + 0.001),
    }
    return metadata | {"message_key": f"key é{offset_no}", "payload": payload}


def test_scorer_quarantines_invalid_messages_unchanged_in_one_pass(spark, tmp_path):
    # The corrupt payload is synthetic.
    yes_rsvp = {"response": "yes", "mtime": 5, "event": {"event_id": "e"}}
    reason_by_payload = {
        plain.to_avro(yes_rsvp): None,
        plain.to_avro({"response": "no"}): None,
        plain.to_avro(yes_rsvp | {"mtime": None}): "missing_mtime",
        plain.to_avro(yes_rsvp | {"event": None}): "missing_event_id",
        b"\xff\x00damaged": "invalid_payload",
        None: "invalid_payload",
    }
    messages = [
        message(*offset_and_payload)
        for offset_and_payload in enumerate(reason_by_payload)
    ] * 2
    feed = Feed(spark, tmp_path, MESSAGES)
    quarantine_path = str(tmp_path / "quarantine")
    with feed.job() as job:
        scores = scoring.score_messages(feed.rows, feed.output, quarantine_path, job)
        assert len(job.queries) == 1
        feed.land(*messages)
        job.drain()
    assert read_emitted_rows(scores, "yes_count") == [(0, 2)]
    invalid_messages = [
        m | {"reason": reason_by_payload[m["payload"]]}
        for m in messages
        if reason_by_payload[m["payload"]]
    ]
    assert_same_rows(spark.read.parquet(quarantine_path).drop("part"), invalid_messages)


def test_ingest_is_exactly_once_after_crash(spark, tmp_path):
    # The corrupt payloads are synthetic.
    payloads = [plain.to_avro({"mtime": START_MS}), b"damaged", plain.to_avro({}), b""]
    messages = [
        message(*offset_and_payload) for offset_and_payload in enumerate(payloads)
    ]
    feed = Feed(spark, tmp_path, MESSAGES)
    output_paths = [str(tmp_path / name) for name in "ab"]
    with feed.job() as job:
        archive.archive_messages(feed.rows, *output_paths, job)
        run_once(job, feed, *messages[:2])
    feed.crash_before_last_commit()
    with feed.job() as job:
        records, quarantine = archive.archive_messages(feed.rows, *output_paths, job)
        run_once(job, feed, *messages[2:])
    assert sorted(records.read().select("offset_no", "hour").collect()) == [
        (0, 23),
        (2, None),
    ]
    assert_same_rows(quarantine.read(), messages[1::2])


def test_resends_are_deduplicated_after_crash_and_expired_state_is_evicted(spark, feed):
    def make_rsvp_message(message_id, minute):
        return make_answer(message_id, minute * 60_000, mtime=0, rsvp_id=1)

    with feed.job() as job:
        archive.deduplicate_resends(feed.rows, feed.output, job)
        run_once(
            job,
            feed,
            make_rsvp_message(1, 0),
            make_rsvp_message(1, 0),
            make_answer(9, 0),
        )
    feed.crash_before_last_commit()
    with feed.job() as job:
        deduplicated = archive.deduplicate_resends(feed.rows, feed.output, job)
        run_once(
            job,
            feed,
            make_rsvp_message(2, 10),
            make_rsvp_message(3, 20),
            make_rsvp_message(4, 31),
        )
    assert sorted(row.message_id for row in deduplicated.read().collect()) == [1, 4, 9]
    assert spark.read.parquet(f"{job.checkpoint}/sendings/whole=1").count() == 1


def test_headcounts_survive_a_crash_and_emit_only_changes(spark, feed):
    with feed.job() as job:
        attendance.keep_headcounts(feed.answers, feed.output, job)
        run_once(
            job,
            feed,
            make_answer(1, 0, guests=2),
            make_answer(2, 0, guests=5),
            make_answer(3, 0, "other"),
        )
    feed.crash_before_last_commit()
    with feed.job() as job:
        table = attendance.keep_headcounts(feed.answers, feed.output, job)
        run_once(job, feed, make_answer(4, 1, member_id=2, response="no"))
    assert dict(table.read().select("event_id", "headcount").collect()) == {
        "e": 3,
        "other": 1,
    }
    assert spark.read.parquet(f"{feed.output}/changes=1").count() == 1


def test_headcounts_retract_superseded_answers_and_ignore_stale_updates(spark, feed):
    with feed.job(state_buckets=1) as job:
        table = attendance.keep_headcounts(feed.answers, feed.output, job)
        run_once(
            job, feed, *(make_answer(n, 5000, guests=2**62 - n) for n in range(1, 5))
        )
        run_once(
            job,
            feed,
            *(make_answer(10 + n, 6000, member_id=n, response="no") for n in (1, 2, 3)),
        )
        run_once(
            job,
            feed,
            make_answer(20, 0, member_id=1),
            make_answer(21, 0, member_id=4, response="no"),
        )
    (row,) = table.read().collect()
    assert (row.yes_members, row.no_members, row.guest_total) == (1, 3, 2**62 - 4)
    assert spark.read.parquet(f"{feed.output}/changes=2").isEmpty()
    assert read_states(spark, f"{job.checkpoint}/headcounts").count() == 4


def test_leaderboard_logs_late_answers_moved_to_later_batch(feed, caplog):
    with feed.job() as job:
        boards.publish_top_events(feed.answers, feed.output, job)
        run_once(job, feed, make_answer(1, 0), make_answer(2, 30_000))
        run_once(
            job, feed, make_answer(3, 1), make_answer(4, 2), make_answer(5, 60_000)
        )
        assert job.keeps_running()
    assert caplog.text.count("moved_rows") == 1 and "{'moved_rows': 2}" in caplog.text


def test_leaderboard_is_published_exactly_once_after_crash(feed):
    with feed.job() as job:
        leaderboard = boards.publish_top_events(feed.answers, feed.output, job, size=1)
        run_once(
            job,
            feed,
            make_answer(1, 0),
            make_answer(2, 1),
            make_answer(3, 2, "other"),
            make_answer(4, 10_002),
        )
        assert read_emitted_rows(leaderboard, "event_id", "score") == [(0, "e", 1.0)]
    feed.crash_before_last_commit()
    with feed.job() as job:
        boards.publish_top_events(feed.answers, feed.output, job, size=1)
        job.drain()
    assert read_emitted_rows(leaderboard, "event_id", "score") == [
        (0, "e", 1.0),
        (1, "e", 1.0),
    ]


def test_producer_restart_leaves_published_messages_unchanged(spark, tmp_path):
    feed = Feed(spark, tmp_path, FEED_LINES)
    snapshots = []
    for run_no, line_ids in enumerate([[1, 2], [], [3]], start=1):
        for line_id in line_ids:
            feed.land({"line_id": line_id, "arrived_at": at(0), "body": "{}"})
        with feed.job() as job:
            log = producer.publish_lines(feed.rows, feed.output, job, run_no)
            job.catch_up()
        snapshots.append(
            sorted(log.read().select("offset_no", "run_no", "message_key").collect())
        )
    assert snapshots[0] == snapshots[1] == snapshots[2][:2]
    assert [row[:2] for row in snapshots[2]] == [(1, 1), (2, 1), (3, 3)]


def make_chunk(chunk_no, body):
    return {
        "connection_id": 1,
        "chunk_no": chunk_no,
        "arrived_at": at(chunk_no),
        "body": body,
    }


def read_published_values(log, field):
    return sorted(
        (m.offset_no, plain.from_avro(m.payload)[field]) for m in log.read().collect()
    )


def test_json_object_is_reassembled_across_triggers_and_crash(spark, tmp_path):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    with feed.job() as job:
        producer.publish_chunks(feed.rows, feed.output, job)
        run_once(
            job,
            feed,
            make_chunk(1, b'{"response": "a"} {"response": 1} {"response": "\xc3'),
        )
    feed.crash_before_last_commit()
    with feed.job() as job:
        log = producer.publish_chunks(feed.rows, feed.output, job)
        run_once(job, feed, make_chunk(2, b"\xa9}\\"))
        run_once(job, feed, make_chunk(3, b'""}'))
    assert read_published_values(log, "response") == [(1, "a"), (3, 'é}"')]


def test_out_of_order_chunks_are_buffered_and_late_chunk_does_not_block_stream(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    with feed.job() as job:
        log = producer.publish_chunks(feed.rows, feed.output, job)
        run_once(job, feed, make_chunk(1, b'{"rsvp_id": 1'), make_chunk(3, b"4}"))
        assert read_published_values(log, "rsvp_id") == []
        run_once(job, feed, make_chunk(2, b"23"))
        assert read_published_values(log, "rsvp_id") == [(1, 1234)]
        run_once(
            job,
            feed,
            make_chunk(0, b'{"rsvp_id": 9}'),
            *[make_chunk(4, b'{"rsvp_id": 5}')] * 2,
        )
    assert read_published_values(log, "rsvp_id") == [(1, 1234), (2, 5)]
    missed_chunks_df = spark.read.parquet(
        f"{feed.output}/{producer.MISSED_CHUNKS_PATH}"
    )
    assert missed_chunks_df.select("chunk_no", "body").collect() == [
        (0, b'{"rsvp_id": 9}')
    ]


def test_chunk_gap_is_skipped_after_timeout_or_at_end_of_stream(spark, tmp_path):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    with feed.job() as job:
        log = producer.publish_chunks(feed.rows, feed.output, job, gap_wait_ms=100)
        run_once(
            job,
            feed,
            make_chunk(0, b'{"rsvp_id": 1'),
            make_chunk(5, b"2}"),
            make_chunk(104, b'{"rsvp_id"'),
        )
        assert read_published_values(log, "rsvp_id") == []
        run_once(job, feed, make_chunk(105, b": 3}"))
        assert read_published_values(log, "rsvp_id") == [(1, 12)]
        job.finish()
    assert read_published_values(log, "rsvp_id") == [(1, 12), (2, 3)]


def test_incomplete_object_checkpoints_only_new_bytes_per_trigger(spark, tmp_path):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    rng = Random(0)
    fragments = [rng.randbytes(20_000).hex() for _ in range(3)]
    with feed.job() as job:
        log = producer.publish_chunks(feed.rows, feed.output, job)
        for chunk_no, text in enumerate(['{"response": "', *fragments, '"}']):
            run_once(job, feed, make_chunk(chunk_no, text.encode()))
    checkpoint_bytes = sum(
        file.stat().st_size for file in Path(job.checkpoint).rglob("*.parquet")
    )
    assert checkpoint_bytes < 1.5 * len("".join(fragments))
    assert read_published_values(log, "response") == [(1, "".join(fragments))]


def test_idle_connection_is_evicted_from_state(spark, tmp_path):
    feed = Feed(spark, tmp_path, FEED_CHUNKS)
    with feed.job() as job:
        producer.publish_chunks(feed.rows, feed.output, job)
        run_once(job, feed, make_chunk(0, b"{"))
        run_once(
            job,
            feed,
            make_chunk(0, b"{")
            | {"connection_id": 2, "arrived_at": at(IDLE_TIMEOUT_MS)},
        )
    state_df = spark.read.parquet(f"{job.checkpoint}/connections/trigger=1")
    assert [row.connection_id for row in state_df.collect()] == [2]


def test_running_job_logs_progress_and_propagates_query_errors(feed, caplog):
    caplog.set_level("INFO", "groundswell")
    with feed.job() as job:
        job.append("copy", feed.rows, feed.output)
        run_once(job, feed, make_answer(1, 900_000), make_answer(2, 0))
        assert job.keeps_running(0) and "copy: 2 rows" in caplog.text
        (feed.source / "damaged.parquet").write_text("made up, and no Parquet")
        with pytest.raises(StreamingQueryException, match="damaged.parquet"):
            all(job.keeps_running(0.1) for _ in range(600))
    assert not job.keeps_running(0)


def test_job_requires_checkpoint_location(spark):
    with pytest.raises(ValueError, match="checkpoint"):
        StreamJob(spark, "")


@pytest.mark.parametrize(
    "setting", [{"batch_ms": 0}, {"period_ms": -1}, {"decay": 1.0}]
)
def test_invalid_score_rules_are_rejected(setting):
    with pytest.raises(ValueError):
        ScoreRule(**setting)
