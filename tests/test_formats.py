"""Tests for framing and JSON/Avro decoding. All records and corrupted bytes are synthetic."""

import json
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from groundswell.functions import braces
from groundswell.functions.strict_json import matches_record_schema
from groundswell.operators import framing
from groundswell.operators.decoding import decode_avro, decode_json
from groundswell.schema import DOUBLE, LONG, RECORD, TEXT
from groundswell.sources.tables import load_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import EDGE_CASE_TEXTS

SAMPLE_VALUES_BY_TYPE = {
    TEXT: [*EDGE_CASE_TEXTS, "null", "12", '":1,"', "x" * 300],
    LONG: [0, -1, 63, 64, -65, 2**31, 2**53 + 1, 2**63 - 1, -(2**63)],
    DOUBLE: [0.0, 0.1, -179.99999, 5e-324, 1.7976931348623157e308],
}


def random_value(rng, data_type=RECORD):
    if isinstance(data_type, StructType):
        return {
            field.name: (
                random_value(rng, field.dataType) if rng.random() < 0.7 else None
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        size = rng.choice([0, 1, 1, 2, 3, 70])
        return [random_value(rng, data_type.elementType) for _ in range(size)]
    return rng.choice(SAMPLE_VALUES_BY_TYPE[data_type])


def damaged(rng, data, tokens):
    """Corrupt `data` by deleting, replacing or inserting a short sequence at a random position."""
    start = rng.randrange(len(data) + 1)
    return data[:start] + rng.choice(tokens) + data[start + rng.choice([0, 1, 1, 4]) :]


def collect_column(df, column):
    return [row[column] for row in collect_rows(df.orderBy("number").select(column))]


def create_numbered_df(spark, column, values):
    return spark.createDataFrame(
        pa.table({"number": range(len(values)), column: values})
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.text('{}"\\a', max_size=40).map(str.encode),
    st.lists(st.integers(0, 40), max_size=4),
)
def test_brace_scan_is_independent_of_chunk_boundaries(data, split_points):
    object_spans = []
    mode = braces.OUTSIDE
    depth = 0
    start = None
    for low, high in pairwise([0, *sorted(split_points), 40]):
        chunk = data[low:high]
        previous_count = len(object_spans)
        transition = braces.lookup_transition(braces.outcomes(chunk), mode, depth)
        for span in braces.spans(chunk, mode, depth):
            start = low + span.start if mode == braces.OUTSIDE else start
            mode, depth = span.mode, span.depth
            object_spans += [(start, low + span.end)] if mode == braces.OUTSIDE else []
        assert transition == (mode, depth, len(object_spans) - previous_count)
    assert object_spans == plain.frame(data)[0]


@pytest.mark.parametrize(
    "chunks, size", [(1, 10**6), (50, 10**6), (1000, 1), (20, 700)]
)
def test_framing_is_independent_of_segment_size(
    spark, awkward_dir, monkeypatch, chunks, size
):
    monkeypatch.setattr(framing, "BLOCK_CHUNKS", chunks)
    monkeypatch.setattr(framing, "SEGMENT_BYTES", size)
    framed_df = framing.frame_objects(load_table(spark, awkward_dir, "feed_chunks"))
    expected = plain.framed_objects(plain.read_table(awkward_dir, "feed_chunks"))
    assert_same_rows(framed_df, list(expected))


@pytest.mark.parametrize("spacing, size, most_segments", [(10**9, 1, 6), (1, 5000, 24)])
def test_segments_are_split_by_byte_size_not_chunk_number(
    spark, spacing, size, most_segments
):
    chunks_df = spark.range(4096).selectExpr(
        "1L AS connection_id",
        f"id * {spacing} AS chunk_no",
        "timestamp_seconds(id) AS arrived_at",
        f"binary(if(id = 0, '{{', repeat(' ', {size}))) AS body",
    )
    sizes = [
        row[0]
        for row in framing.split_into_fragments(chunks_df)
        .selectExpr("length(body)")
        .collect()
    ]
    assert len(sizes) <= most_segments and max(sizes) <= framing.SEGMENT_BYTES + size


def test_corrupt_json_decoding_matches_reference_decoder(spark):
    rng, texts = Random(5), []
    tokens = [
        "",
        *'{}[],:"\\ \n\f\x0b-+.0eE\x00',
        "null",
        "true",
        "1.0",
        '"7"',
        "NaN",
        "{}",
        "//",
    ]
    for _ in range(1500):
        format_options = rng.choice([{"separators": (",", ":")}, {}, {"indent": 1}])
        text = json.dumps(random_value(rng), ensure_ascii=False, **format_options)
        texts += [text, *(damaged(rng, text, tokens) for _ in range(5))]
    decoded = collect_rows(decode_json(create_numbered_df(spark, "body", texts)))
    assert {row["reason"] for row in decoded} == {None, "malformed", "wrong_type"}
    for row in decoded:
        assert (row["record"], row["reason"]) == plain.from_json(row["body"]), row[
            "body"
        ]


def test_large_and_deeply_nested_json_does_not_fail_the_job(spark):
    record = {
        "response": '\\"' * 200_000,
        "group": {"group_topics": [{"urlkey": "k"}] * 50_000},
    }
    texts = [json.dumps(record), json.dumps(record)[:-1], '{"x": ' + "[" * 100_000]
    decoded_df = decode_json(create_numbered_df(spark, "body", texts))
    assert collect_column(decoded_df, "reason") == [None, "malformed", "malformed"]


def test_most_feed_lines_are_decoded_without_python_fallback(spark, shared_dir):
    lines_df = load_table(spark, shared_dir, "feed_lines")
    assert (
        lines_df.filter(matches_record_schema(F.col("body"))).count()
        > 0.9 * lines_df.count()
    )


def test_corrupt_avro_decoding_matches_reference_decoder(spark):
    rng = Random(7)
    tokens = [
        b"",
        b"\0",
        b"\1",
        b"\2",
        b"\3",
        b"\x80",
        b"\xff" * 9 + b"\1",
        b"\xfe" * 11,
    ]
    payloads = [
        damaged(rng, plain.to_avro(random_value(rng)), tokens) for _ in range(3000)
    ]
    decoded = collect_column(
        decode_avro(create_numbered_df(spark, "payload", payloads)), "record"
    )
    assert 0 < decoded.count(None) < len(decoded)
    # Compare reprs because corruption can turn a double into NaN, and NaN != NaN.
    assert list(map(repr, decoded)) == [
        repr(plain.from_avro(payload)) for payload in payloads
    ]
