"""Synthetic test tables. All names, accounts and corrupted strings are fictional."""

import json
import math
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from groundswell.schema import SERVICES
from groundswell.sources.tables import TABLES
from tests.support.plain import EPOCH, archived_record, to_avro

# Twenty minutes before midnight UTC.
START_MS = 1_717_198_800_000

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a|b",
    "A",
    "a",
    "a ",
    "é",
    "é",
    "\U0001f388",
    "￮",
    '"{\\',
    "}\n",
]
COORDINATES = [
    *((10.0 + step / 7, 20.0 - step / 9) for step in range(5)),
    *((-16.8, lon) for lon in (179.9, -179.9, 180.0)),
    *(
        (lat, lon)
        for lat, lon in ((89.9, 0.0), (89.9, 170.0), (-0.01, -0.01), (0.1, -0.0))
    ),
    *((0.0, 0.0), (999.0, 3.0), (None, 4.0), (None, None)),
]
EDGE_CASE_LINES = [
    *(
        "",
        " \t\r\n",
        " ",
        "null",
        "5",
        '"x"',
        "[]",
        "[{}]",
        "{}",
        " {} \n",
        "{}{}",
        "{},{}",
    ),
    *(
        "{}]",
        "{},1]",
        "{} x",
        "{'guests': 1}",
        '{"guests": 1,}',
        '{"guests": 01}',
        '{"guests"',
    ),
    *(
        '{"x": NaN}',
        '{"response": "a\tb"}',
        '{"response": "\\u00e9\\n\\ud83c\\udf88"}',
        "﻿{}",
    ),
    *(
        '{"response": 5}',
        '{"response": true}',
        '{"response": {}}',
        '{"Response": 5}',
        "{/**/}",
    ),
    *(
        '{"guests": "x", "guests": 2}',
        '{"guests": 2, "guests": "x"}',
        '{"venue": 1, "venue": {}}',
    ),
    *(
        '{"venue": ""}',
        '{"venue": []}',
        '{"venue": null}',
        '{"venue": "{}"}',
        '{"x": 1, "x": []}',
    ),
    *(
        f'{{"mtime": {number}}}'
        for unquoted in (
            *(
                "12",
                "-0",
                "1.0",
                "1.5",
                "1e3",
                "1.5E+1",
                "15e-1",
                "100e-2",
                "0e99",
                "1e-30",
            ),
            *("1e19", "+1", " 1", "1."),
            *(
                "9223372036854775807",
                "9223372036854775808",
                "-9223372036854775808",
                "true",
                "[1]",
            ),
            *("9223372036854775807.0", "1.0000000000000000000001", "1" + "0" * 45),
        )
        for number in (unquoted, f'"{unquoted}"')
    ),
    *(
        f'{{"venue": {{"lat": {number}}}}}'
        for number in '-0.0 "-0.0" 7 1e-7 "2.5" "NaN" "" "1d" "1\\n" 0.1'.split()
    ),
    *(
        f'{{"group": {{"group_topics": {topics}}}}}'
        for topics in (
            "[]",
            "[null]",
            "[1]",
            "{}",
            '[{}, {"x": 1}, {"x": 2}]',
            '[{"urlkey": 1}]',
        )
    ),
    '{"member": {"other_services": {"twitter": {"identifier": 7}, "other": {"identifier": null}}}}',
    '{"event": {"a.b": null, "": true, "Time": 1.5}, "group": {"group_topics": [[], {"y": "z"}]}}',
    '[{"rsvp_id": 1}, {"rsvp_id": "x"}, {}, {"rsvp_id": 2, "response": "}"}]'
    ' {"rsvp_id": 3, "a": {}',
]


def at(offset_ms):
    """Return the timestamp `offset_ms` milliseconds after the start of the synthetic feed."""
    return EPOCH + timedelta(milliseconds=START_MS) + timedelta(milliseconds=offset_ms)


def make_answer(
    message_id, arrival_ms, event_id="e", mtime=None, response="yes", **fields
):
    """Build an archive row. Times are offsets from the feed start; mtime defaults to arrival_ms."""
    topics = [{"topic_name": name} for name in fields.get("topics", ())]
    return {
        "message_id": message_id,
        "arrived_at": at(arrival_ms),
        "rsvp_id": fields.get("rsvp_id", message_id),
        "mtime": START_MS + (arrival_ms if mtime is None else mtime),
        "response": response,
        "guests": fields.get("guests"),
        "venue": fields.get("venue"),
        "event": {"event_id": event_id, "event_name": fields.get("event_name")},
        "member": {
            "member_id": fields.get("member_id", message_id),
            "other_services": {"twitter": {"identifier": fields.get("twitter")}},
        },
        "grp": {"group_id": fields.get("group_id", 1), "group_topics": topics},
    }


def write_tables(data_dir, **rows_by_table):
    """Write every table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=7):
    """Write tables with low-cardinality keys and coarse timestamps to hit ties and boundaries."""
    rng = Random(seed)
    rsvps = [
        _random_archive_row(rng, message_id)
        for message_id in rng.sample(range(-50, 5000), 1500)
    ]
    return write_tables(
        data_dir,
        rsvps=rsvps + rng.choices(rsvps, k=60) + _generate_resends(rng, rsvps),
        rsvp_messages=list(_generate_messages(rng, rsvps[:400])),
        feed_chunks=list(_generate_chunks(rng, rsvps[400:600])),
        feed_lines=[
            {
                "line_id": index - 5,
                "arrived_at": _random_arrival_time(rng),
                "body": body,
            }
            for index, body in enumerate(
                EDGE_CASE_LINES + [_to_json(rng, row) for row in rsvps[:80]]
            )
        ],
        saved_scores=[
            {
                "event_id": event_id,
                "event_topics": rng.choice([None, [], [None], ["a", None, "a"]]),
                "score": rng.choice([0.0, 0.5, 28.25, 1e308, math.inf]),
                "last_mtime": START_MS + rng.choice([-(10**9), -5_000, 300_000]),
                "yes_count": rng.randrange(9),
            }
            for event_id in ["hot", "gone", "long gone", "", *map(str, range(0, 30, 2))]
        ],
        stored_offsets=[
            {
                "consumer_name": rng.choice(
                    ["trend_scorer", "Trend_scorer", "archiver"]
                ),
                "partition_no": rng.choice([0, 1, 2, 9]),
                "offset_no": rng.choice([None, 2**31 + rng.randrange(-900, 900)]),
                "stored_at": at(rng.choice([0, 1, 10**12])),
            }
            for _ in range(30)
        ]
        + [
            {
                "consumer_name": "idle",
                "partition_no": 0,
                "offset_no": None,
                "stored_at": at(0),
            }
        ],
        polled_messages=list(
            _generate_polled_messages(rng, _generate_messages(rng, rsvps[:900]))
        ),
    )


def _random_arrival_time(rng):
    return at(
        rng.randrange(480) * 5_000 + rng.choice([0, 0, 0, -0.001, 0.001, 1, 2_499.5])
    )


def _random_archive_row(rng, message_id):
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def skewed_key(hot_key, other_keys):
        return maybe_null(hot_key if rng.random() < 0.34 else rng.choice(other_keys))

    arrived_at = _random_arrival_time(rng)
    delay_ms = rng.choice(
        [0] * 20 + [1, 9_999, 15_000, 120_000, 180_000, 600_000, -1, -200_000]
    )
    if rng.random() < 0.004:
        delay_ms = rng.choice([20_000_000, START_MS + 10**9])
    mtime = (arrived_at - EPOCH) // timedelta(seconds=5) * 5_000 - delay_ms
    event_id = skewed_key("hot", [*map(str, range(30)), *EDGE_CASE_TEXTS])
    group_id = skewed_key(5, range(-3, 25))
    names = [
        f"t{(group_id or 0) // 2 + rng.randrange(3)}" for _ in range(rng.randrange(4))
    ]
    names += (
        rng.choice([[]] * 5 + [[None], [rng.choice(EDGE_CASE_TEXTS)]])
        if group_id == 5
        else []
    )
    names = ["alone"] if group_id == 24 else names
    topics = [
        maybe_null({"urlkey": maybe_null("key"), "topic_name": name}) for name in names
    ]
    accounts = {
        service: {
            "identifier": maybe_null(
                rng.choice(["", "  ", "\t", "x", "X", "x ", "y", "z"])
            )
        }
        for service in SERVICES
        if rng.random() < 0.01
    }
    (lat, lon), (group_lat, group_lon) = rng.choices(COORDINATES, k=2)
    venue = {
        "venue_name": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
        "lon": lon,
        "lat": lat,
    }
    member_id = skewed_key(
        1, range(4 * ((group_id or 0) // 2), 4 * ((group_id or 0) // 2) + 9)
    )
    event_time = rng.choice(
        [START_MS + 10**8, -5, -(2**63), 2**63 - 1, 253_402_300_799_999]
    )
    group = {
        "group_topics": maybe_null(topics),
        "group_city": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
        "group_country": maybe_null(rng.choice(["xa", "XA", " xb"])),
        "group_id": group_id,
        "group_name": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
        "group_lon": group_lon,
        "group_lat": group_lat,
    }
    return {
        "message_id": message_id,
        "arrived_at": arrived_at,
        "venue": maybe_null(venue | {"venue_id": maybe_null(rng.randrange(40))}),
        "visibility": maybe_null("public"),
        "response": maybe_null(
            rng.choice(["yes"] * 12 + ["no"] * 4 + ["YES", "yes ", ""])
        ),
        "guests": maybe_null(rng.choice([0, 1, -1, 99])),
        "member": maybe_null(
            {
                "member_id": member_id,
                "photo": maybe_null("p"),
                "other_services": accounts,
            }
        ),
        "rsvp_id": skewed_key(10, range(-5, 150)),
        "mtime": maybe_null(mtime),
        "event": maybe_null(
            {
                "event_name": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
                "event_id": event_id,
                "time": event_time,
            }
        ),
        "grp": maybe_null(group),
    }


def _generate_resends(rng, rsvps):
    resends = []
    for row in rng.sample(rsvps, 60):
        for _ in range(rng.randrange(1, 4)):
            delay_us = rng.choice([0, 1, 4 * 10**8, 6 * 10**8, 6 * 10**8 + 1])
            delay = timedelta(microseconds=delay_us)
            row = row | {
                "message_id": -100 - len(resends),
                "arrived_at": row["arrived_at"] + delay,
            }
            resends.append(row)
    return resends


def _to_json(rng, row):
    return json.dumps(archived_record(row), ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng, rsvps):
    for row, offset in zip(rsvps, rng.sample(range(-600, 600), len(rsvps))):
        payload = to_avro(archived_record(row))
        invalid_utf8 = payload.replace(b"key", b"\xffe\xc3")
        edge_cases = [
            None,
            b"",
            payload[:-1],
            payload + b"\0",
            b"{}",
            bytes(9),
            invalid_utf8,
        ]
        yield {
            "partition_no": rng.choice([0, 0, 0, 1, 2, 3]),
            "offset_no": 2**31 + offset,
            "arrived_at": row["arrived_at"],
            "message_key": rng.choice([None, f"key-{rng.randrange(300)}"]),
            "payload": rng.choice([payload] * 40 + edge_cases),
        }


def _generate_polled_messages(rng, messages):
    """Assign poll numbers so partitions are consumed promptly, with lag, in bursts or in bulk."""
    for message in messages:
        base = (message["arrived_at"] - EPOCH) // timedelta(seconds=10)
        polls = [
            base + rng.choice([-1, 0, 0, 9]),
            base + 5,
            base + -base % 13,
            base + -base % 100,
        ]
        yield message | {"poll_no": polls[message["partition_no"]]}


def _generate_chunks(rng, rsvps):
    for connection_id in range(8):
        texts = [
            _to_json(rng, row).encode() for row in rng.sample(rsvps, 4 * connection_id)
        ]
        texts += [b'{"response": "\xff\xe2\x82"}', b'{"guests": }', b"<html>"][
            : connection_id % 4
        ]
        data = b"".join(
            text + rng.choice([b"", b"\n", b",", b'"} \\']) for text in texts
        )
        data += rng.choice(
            [b"", b'{"event": {"event_name": "cut\\', b'{"a": {}' + data]
        )
        chunk_no = rng.randrange(-300, 300)
        arrival_ms = rng.randrange(100_000)
        while True:
            size = rng.choice([0, 1, 2, 30, 200, 1500])
            chunk_no = chunk_no + rng.choice([1, 1, 40])
            arrival_ms = arrival_ms + rng.randrange(9_000)
            yield {
                "connection_id": connection_id,
                "chunk_no": chunk_no,
                "arrived_at": at(arrival_ms - rng.choice([0.0] * 9 + [0.4, 150_000])),
                "http_status": rng.choice([200, 200, 503]),
                "body": data[:size],
            }
            if not (data := data[size:]):
                break
