"""Tests the raw feed jobs against a pure-Python reference implementation of the feed formats."""

import gzip
from collections import defaultdict
from datetime import timedelta
from hashlib import sha256
from itertools import pairwise

from pyspark.sql.types import ArrayType, StructType

from groundswell.plans.feed import decoding, monitoring, publishing
from groundswell.schema import RECORD
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.jobs import parametrize_jobs


def decode_feed_lines(data_dir):
    for line in plain.read_table(data_dir, "feed_lines"):
        yield line, *plain.from_json(line["body"])


def decode_feed_objects(data_dir):
    for obj in plain.framed_objects(plain.read_table(data_dir, "feed_chunks")):
        record, reason = plain.from_json(obj["object_text"])
        if not reason:
            yield obj, record


def expected_receipt(record):
    payload = plain.to_avro(record)
    return {
        "rsvp_id": record["rsvp_id"],
        "payload_size": len(payload),
        "payload_sha256": sha256(payload).hexdigest(),
    }


def drop_random_keys(rows):
    keys = {row.pop("message_key") for row in rows}
    assert len(keys) == len(rows) and {len(key) for key in keys} == {36}
    return rows


@parametrize_jobs(decoding.frame_json_objects)
def test_objects_are_framed(result, data_dir):
    expected = list(plain.framed_objects(plain.read_table(data_dir, "feed_chunks")))
    assert_same_rows(result, expected)


@parametrize_jobs(decoding.decode_json_records)
def test_valid_lines_are_decoded(result, data_dir):
    expected = [
        {"line_id": line["line_id"], **plain.flat(record)}
        for line, record, reason in decode_feed_lines(data_dir)
        if not reason
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(decoding.decode_json_rejects)
def test_invalid_lines_are_rejected_with_a_reason(result, data_dir):
    expected = [
        {"line_id": line["line_id"], "reason": reason, "body": line["body"]}
        for line, _, reason in decode_feed_lines(data_dir)
        if reason
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(decoding.recover_rejected_lines)
def test_rejected_lines_are_recovered(result, data_dir):
    expected = []
    for line, _, reason in decode_feed_lines(data_dir):
        data = line["body"].encode() if reason else b""
        for object_no, (start, end) in enumerate(plain.frame(data)[0], start=1):
            record, _ = plain.from_json(data[start:end].decode())
            if plain.field(record, "rsvp_id") is not None:
                row = plain.flat(record)
                fields = {
                    name: row[name]
                    for name in ("rsvp_id", "event_id", "response", "mtime")
                }
                expected.append(
                    {"line_id": line["line_id"], "object_no": object_no, **fields}
                )
    assert expected
    assert_same_rows(result, expected)


@parametrize_jobs(decoding.export_json_feed)
def test_export_is_lossless(result, data_dir):
    records = map(plain.archived_record, plain.read_table(data_dir, "rsvps"))
    assert_same_rows(result, list(map(plain.flat, records)))


def test_gzip_export_matches_uncompressed_export(spark, awkward_dir, tmp_path):
    decoding.export_json_feed(spark, awkward_dir, str(tmp_path / "packed"))
    decoding.export_json_feed(
        spark, awkward_dir, str(tmp_path / "plain"), compression="none"
    )
    compressed, uncompressed = (
        b"".join(path.read_bytes() for path in tmp_path.glob(f"{name}/lines/part-*"))
        for name in ("packed", "plain")
    )
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert 4 * len(compressed) < len(uncompressed)


@parametrize_jobs(publishing.feed_publish_stream)
def test_valid_objects_are_published(result, data_dir):
    expected = [
        {"connection_id": obj["connection_id"], "object_no": obj["object_no"]}
        | {"log_name": "rsvp_events", **expected_receipt(record)}
        for obj, record in decode_feed_objects(data_dir)
    ]
    assert_same_rows(drop_random_keys(result), expected)


@parametrize_jobs(publishing.feed_publish_restart)
def test_lines_are_published_exactly_once_across_restart(result, data_dir):
    published = drop_random_keys(result)
    assert {row.pop("run_no") for row in published} == {1, 2}
    expected = [
        {"line_id": line["line_id"], **expected_receipt(record)}
        for line, record, reason in decode_feed_lines(data_dir)
        if not reason
    ]
    assert_same_rows(published, expected)


@parametrize_jobs(publishing.feed_to_trends_stream)
def test_feed_produces_latest_score_per_event(result, data_dir):
    arrivals = (
        (obj["arrived_at"], record) for obj, record in decode_feed_objects(data_dir)
    )
    latest = {row["event_id"]: row for row in plain.compute_score_history(arrivals)}
    for row in latest.values():
        del row["topics"]
    assert_same_rows(result, list(latest.values()))


@parametrize_jobs(monitoring.feed_connection_health)
def test_connection_health(result, data_dir):
    expected = []
    connections = plain.group_by_connection(plain.read_table(data_dir, "feed_chunks"))
    for connection_id, chunks in connections.items():
        data = b"".join(chunk["body"] for chunk in chunks)
        texts = [obj["object_text"] for obj in plain.framed_objects(chunks)]
        gaps = [b["arrived_at"] - a["arrived_at"] for a, b in pairwise(chunks)]
        expected.append(
            {
                "connection_id": connection_id,
                "http_status": chunks[0]["http_status"],
                "chunk_count": len(chunks),
                "byte_count": len(data),
                "object_count": len(texts),
                "valid_count": sum(plain.from_json(text)[1] is None for text in texts),
                "unfinished_bytes": plain.frame(data)[1],
                "longest_silence_ms": max([timedelta(), *gaps])
                // timedelta(milliseconds=1),
            }
        )
    assert_same_rows(result, expected)


def find_unknown_fields(value, data_type, prefix=""):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        plain.RawJsonNumber: "number",
        bool: "boolean",
    }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        for item in value:
            yield from find_unknown_fields(item, data_type.elementType, prefix)
    elif isinstance(data_type, StructType) and isinstance(value, dict):
        for name, child in value.items():
            if name in data_type.names:
                yield from find_unknown_fields(
                    child, data_type[name].dataType, f"{prefix}{name}."
                )
            else:
                yield prefix + name, json_types.get(type(child), "null")


@parametrize_jobs(monitoring.feed_schema_drift)
def test_schema_drift(result, data_dir):
    arrivals_by_field = defaultdict(list)
    for line in plain.read_table(data_dir, "feed_lines"):
        for unknown_field in set(
            find_unknown_fields(plain.parse_object(line["body"]), RECORD)
        ):
            arrivals_by_field[unknown_field].append(line["arrived_at"])
    expected = [
        {"field_path": path, "json_type": json_type, "line_count": len(times)}
        | {"first_seen": min(times), "last_seen": max(times)}
        for (path, json_type), times in arrivals_by_field.items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(
    decoding.frame_json_objects,
    decoding.decode_json_rejects,
    decoding.recover_rejected_lines,
    decoding.export_json_feed,
    publishing.feed_publish_stream,
    publishing.feed_publish_restart,
    publishing.feed_to_trends_stream,
    monitoring.feed_connection_health,
    monitoring.feed_schema_drift,
    on=["empty"],
)
def test_empty_feed_returns_no_rows(result):
    assert result == []
