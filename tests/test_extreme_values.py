"""Tests that jobs handle values at the limits of their numeric types, using synthetic rows."""

import json
import math
from itertools import product
from random import Random

import pytest

from groundswell.plans.archive import quality, upkeep, views
from groundswell.plans.audience import members
from groundswell.plans.events import streams as event_streams
from groundswell.plans.feed import monitoring as feed_monitoring
from groundswell.plans.log import monitoring as log_monitoring
from groundswell.plans.places import hotspots, reports
from groundswell.plans.scores import boards, history, streams, tuning
from groundswell.plans.topics import movement
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import parametrize_jobs
from tests.support.plain import EPOCH, to_avro
from tests.support.samples import START_MS, make_answer, at, write_tables

EXTREME_LONGS = [-(2**63), -(2**63) + 1, -1, 0, 2**53 + 1, 2**63 - 2, 2**63 - 1]
EXTREME_DOUBLES = [math.nan, math.inf, -math.inf, 1e308, -0.0, 90.0, -90.0, 5e-324]
EXTREME_TIMESTAMPS = [EPOCH.replace(year=year) for year in (1, 1969, 1970, 2300, 9999)]
EXTREME_TIMESTAMPS += [at(n * 600_000) for n in range(9)]


def make_extreme_rsvp(rng, message_id):
    def random_fields(values, *names):
        return {name: rng.choice(values) for name in names}

    row = make_answer(
        message_id,
        0,
        event_id=rng.choice("xyz"),
        response=rng.choice(["yes", "yes", "no"]),
        topics=rng.sample("abcd", 2),
        venue=random_fields(EXTREME_LONGS, "venue_id")
        | random_fields(EXTREME_DOUBLES, "lat", "lon"),
        **random_fields(EXTREME_LONGS, "rsvp_id", "member_id", "group_id", "guests"),
    )
    row["event"] |= random_fields(EXTREME_LONGS, "time")
    row["grp"] |= random_fields(
        EXTREME_DOUBLES, "group_lat", "group_lon"
    ) | random_fields("uv", "group_city")
    row["grp"] |= {"group_country": "xa"}
    return (
        row
        | random_fields(EXTREME_TIMESTAMPS, "arrived_at")
        | random_fields([*EXTREME_LONGS, START_MS], "mtime")
    )


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    rng = Random(11)
    key_pairs = list(product(EXTREME_LONGS[:2], EXTREME_LONGS))
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        rsvps=[
            make_extreme_rsvp(rng, message_id)
            for message_id in (*EXTREME_LONGS, *range(1, 300))
        ],
        rsvp_messages=[
            {"partition_no": partition_no, "offset_no": offset_no}
            | {
                "arrived_at": rng.choice(EXTREME_TIMESTAMPS),
                "payload": to_avro({"mtime": offset_no}),
            }
            for partition_no, offset_no in key_pairs
        ],
        feed_chunks=[
            {"connection_id": connection_id, "chunk_no": chunk_no, "http_status": 200}
            | {
                "arrived_at": rng.choice(EXTREME_TIMESTAMPS),
                "body": json.dumps({"x": chunk_no}).encode(),
            }
            for connection_id, chunk_no in key_pairs
        ],
        stored_offsets=[
            {
                "consumer_name": "reader",
                "partition_no": partition_no,
                "offset_no": offset_no,
            }
            | {"stored_at": rng.choice(EXTREME_TIMESTAMPS)}
            for partition_no, offset_no in key_pairs
        ],
    )


@parametrize_jobs(
    event_streams.event_headcount_stream,
    event_streams.quick_cancellations_stream,
    event_streams.event_minute_counts_stream,
    event_streams.event_rushes_stream,
    movement.topic_sliding_counts_stream,
    movement.trending_spells,
    movement.rising_topics,
    boards.trending_topics_stream,
    boards.current_top_events,
    history.event_time_scores,
    tuning.late_batch_audit,
    upkeep.dedupe_rsvps_stream,
    upkeep.group_topic_history,
    views.timestamp_view,
    quality.arrival_delay_quantiles,
    members.rapid_responders,
    reports.nearby_trending_events,
    reports.trend_heat_map,
    reports.topic_city_spread,
    hotspots.venue_hotspots,
    feed_monitoring.feed_connection_health,
    log_monitoring.message_log_audit,
    log_monitoring.offset_rewind_audit,
    on=["extreme"],
)
def test_arithmetic_does_not_overflow(result):
    assert isinstance(result, list)


@parametrize_jobs(streams.trend_scores_restart, on=["extreme"])
def test_streaming_scores_match_batch_backfill(spark, result, data_dir):
    for row in result:
        del row["run_no"]
    assert_same_rows(
        result, collect_rows(history.trend_scores_backfill(spark, data_dir))
    )
