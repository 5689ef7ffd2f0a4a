"""Split the byte stream of each feed connection into JSON objects.

An object's boundary depends on every preceding byte, but a single connection may carry much of the
feed. Each connection is therefore partitioned into blocks of chunks, and each block is split by
byte size into segments, which are scanned in parallel:

1. Each segment is summarised as a state transition table covering every possible entry state.
2. A sequential pass over a connection's summaries, which contain no raw bytes, resolves each
   segment's actual entry state.
3. Each segment is split into fragments. Only the few fragments of objects that cross a segment
   boundary are shuffled again.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from groundswell.functions import braces
from groundswell.functions.times import truncating_div
from groundswell.schema import BYTES, FLAG, INSTANT, INT, LONG, TEXT, struct
from groundswell.storage import materialize

BLOCK_CHUNKS = 1024
SEGMENT_BYTES = 1 << 20
ENTRIES_PER_BATCH = 10_000
# Connections outside the top N by chunk count are too small to cause straggler tasks.
MAX_SPARSE_CONNECTIONS = 10_000

_BLOCK_KEYS = ["connection_id", "block_no"]
_SEGMENT_KEY_SCHEMA = struct(connection_id=LONG, block_no=LONG, segment_no=LONG)
_OBJECT_KEYS = ["connection_id", "object_no"]
_SCAN_STATE_SCHEMA = struct(mode=INT, depth=LONG, object_no=LONG, start_byte=LONG)
_SUMMARY_SCHEMA = StructType(
    [
        *_SEGMENT_KEY_SCHEMA,
        *struct(size=LONG, outcomes=ArrayType(ArrayType(ArrayType(LONG)))),
    ]
)
_ENTRY_STATE_SCHEMA = StructType(
    [*_SEGMENT_KEY_SCHEMA, *_SCAN_STATE_SCHEMA, *struct(ends_in_tail=FLAG)]
)
_FRAGMENT_SCHEMA = struct(
    connection_id=LONG,
    object_no=LONG,
    start_byte=LONG,
    body=BYTES,
    chunk_no=LONG,
    arrived_at=INSTANT,
    kind=TEXT,
    mode=INT,
    depth=LONG,
)


def frame_objects(chunks: DataFrame) -> DataFrame:
    """Return one row per complete top-level object in each connection, valid JSON or not."""
    return assemble_objects(materialize(split_into_fragments(chunks)))


def split_into_fragments(
    chunks: DataFrame, scan_states: DataFrame | None = None, may_have_gaps: bool = True
) -> DataFrame:
    """Return one fragment per object and segment, with its last chunk and final scan state.

    `kind` is 'whole' for an entire object, 'part' for a fragment of a complete one, or 'tail' for a
    fragment of the object after a connection's last complete one (empty if it has not started).
    Connections in `scan_states` resume from their `mode`, `depth`, `object_no` and `start_byte`.
    """
    dense_chunks = chunks.withColumn("width", F.lit(BLOCK_CHUNKS))
    segments = _build_segments(
        _with_block_width(chunks) if may_have_gaps else dense_chunks
    )
    summaries = segments.mapInArrow(_summarise_segments, _SUMMARY_SCHEMA)
    if scan_states is not None:
        resume_states = scan_states.select(
            "connection_id", F.struct(*_SCAN_STATE_SCHEMA.names).alias("resumed")
        )
        summaries = summaries.unionByName(resume_states, allowMissingColumns=True)
    segment_state = F.struct(
        "segment_no", F.struct(*_SCAN_STATE_SCHEMA.names, "ends_in_tail")
    )
    entry_states = (
        summaries.repartition("connection_id")
        .sortWithinPartitions(*_SEGMENT_KEY_SCHEMA.names)
        .mapInArrow(_compute_entry_states, _ENTRY_STATE_SCHEMA)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.map_from_entries(F.collect_list(segment_state)).alias("entries"))
    )
    # An inner join would add a filter to the left side, preventing shuffle reuse between the sides.
    segments_with_states = segments.join(
        entry_states.hint("shuffle_hash"), _BLOCK_KEYS, "left"
    )
    split_input = segments_with_states.selectExpr(
        "connection_id", "chunks", "entries[segment_no] AS entry"
    )
    return split_input.mapInArrow(_split_segments, _FRAGMENT_SCHEMA)


def assemble_objects(fragments: DataFrame) -> DataFrame:
    """Reassemble fragments into objects. Invalid UTF-8 bytes become U+FFFD in `object_text`."""
    whole_objects = fragments.where("kind = 'whole'").select(
        *_OBJECT_KEYS, "start_byte", "body", "arrived_at"
    )
    reassembled_objects = (
        fragments.where("kind = 'part'")
        .groupBy(*_OBJECT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start_byte, body, arrived_at))) AS parts"
            )
        )
        .selectExpr(
            *_OBJECT_KEYS,
            "parts[0].start_byte AS start_byte",
            "aggregate(parts.body, X'', (head, rest) -> concat(head, rest)) AS body",
            "element_at(parts, -1).arrived_at AS arrived_at",
        )
    )
    return whole_objects.unionByName(reassembled_objects).selectExpr(
        *_OBJECT_KEYS,
        "start_byte",
        "make_valid_utf8(string(body)) AS object_text",
        "arrived_at",
    )


def select_tail_fragments(fragments: DataFrame) -> DataFrame:
    """Return the fragments of each connection's incomplete trailing object.

    Tails are never reassembled: after one unmatched brace, the tail spans the rest of the stream.
    """
    return fragments.where("kind = 'tail'")


def frame_texts(rows: DataFrame, text: str = "body") -> DataFrame:
    """Explode the `text` column into one row per complete object, with a 1-based `object_no`."""

    def extract_objects(data: bytes) -> list[str]:
        closed_spans = (
            span for span in braces.spans(data) if span.mode == braces.OUTSIDE
        )
        return [
            data[span.start : span.end].decode(errors="replace")
            for span in closed_spans
        ]

    @F.arrow_udf("array<string>")
    def extract_objects_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_objects(data or b"") for data in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    other_cols = [name for name in rows.columns if name != text]
    objects = F.posexplode(extract_objects_udf(F.col(text).cast("binary"))).alias(
        "index", "object_text"
    )
    exploded = rows.select(*other_cols, objects)
    return exploded.selectExpr(*other_cols, "index + 1L AS object_no", "object_text")


def _with_block_width(chunks: DataFrame) -> DataFrame:
    """Add the block `width` in chunk numbers: `BLOCK_CHUNKS`, or more for long, sparse connections."""
    chunk_count = F.count("*")
    chunk_range = F.max("chunk_no").cast("double") - F.min("chunk_no")
    width = F.least(chunk_range / chunk_count * BLOCK_CHUNKS, F.lit(2.0**62)).cast(
        "long"
    )
    sparse_connections = (
        chunks.groupBy("connection_id")
        .agg(chunk_count.alias("count"), width.alias("width"))
        .where((F.col("count") > BLOCK_CHUNKS) & (F.col("width") > BLOCK_CHUNKS))
        .orderBy(F.desc("count"), "connection_id")
        .limit(MAX_SPARSE_CONNECTIONS)
    )
    return chunks.join(F.broadcast(sparse_connections), "connection_id", "left").fillna(
        BLOCK_CHUNKS, "width"
    )


def _build_segments(chunks: DataFrame) -> DataFrame:
    """Collect sorted `chunks` per segment, ending at the one that hits a `SEGMENT_BYTES` boundary."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("chunk_no")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    byte_offset = F.zeroifnull(F.sum(F.octet_length("body")).over(preceding_window))
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk_no", "arrived_at", "body"))
    )
    return (
        chunks.withColumn("block_no", F.expr("chunk_no div width"))
        .withColumn("segment_no", truncating_div(byte_offset, SEGMENT_BYTES))
        .groupBy(*_SEGMENT_KEY_SCHEMA.names)
        .agg(sorted_chunks.alias("chunks"))
    )


def _concat_chunk_bytes(chunks: pa.StructArray) -> bytes:
    return b"".join(chunks.field("body").to_pylist())


def _summarise_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        segment_bodies = (
            _concat_chunk_bytes(chunks.values) for chunks in batch["chunks"]
        )
        sizes, transitions = zip(
            *((len(data), braces.outcomes(data)) for data in segment_bodies)
        )
        summaries = {name: batch[name] for name in _SEGMENT_KEY_SCHEMA.names}
        summaries |= {"size": sizes, "outcomes": transitions}
        yield pa.record_batch(summaries, schema=to_arrow_schema(_SUMMARY_SCHEMA))


def _compute_entry_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    summaries = chain.from_iterable(batch.to_pylist() for batch in batches)
    connections = groupby(summaries, itemgetter("connection_id"))
    entry_states = chain.from_iterable(
        _scan_connection(group) for _, group in connections
    )
    for state_batch in batched(entry_states, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(state_batch, to_arrow_type(_ENTRY_STATE_SCHEMA))
        )


def _scan_connection(summaries: Iterable[dict]) -> Iterator[tuple]:
    """Yield the entry state of each segment in a connection.

    States are buffered because `ends_in_tail` is true only if no later segment closes an object.
    """
    mode = braces.OUTSIDE
    depth = 0
    object_no = 1
    start_byte = 0
    pending_states = []
    for summary in summaries:
        if resume_state := summary.get("resumed"):
            mode, depth, object_no, start_byte = resume_state.values()
            continue
        entry_state = (
            *(summary[name] for name in _SEGMENT_KEY_SCHEMA.names),
            mode,
            depth,
            object_no,
            start_byte,
        )
        mode, depth, closed_count = braces.lookup_transition(
            summary["outcomes"], mode, depth
        )
        if closed_count:
            yield from ((*state, False) for state in pending_states)
            pending_states.clear()
        pending_states.append(entry_state)
        object_no += closed_count
        start_byte += summary["size"]
    yield from ((*entry_state, True) for entry_state in pending_states)


def _split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(_FRAGMENT_SCHEMA)
    for batch in batches:
        for connection_id, chunks, entry_state in zip(*batch.columns):
            fragments = _slice_segment(chunks.values, entry_state.as_py())
            fragments["connection_id"] = pa.repeat(
                connection_id, len(fragments["body"])
            )
            yield pa.record_batch(fragments, schema=arrow_schema)


def _slice_segment(chunks: pa.StructArray, entry_state: dict) -> dict:
    data = _concat_chunk_bytes(chunks)
    spans = list(braces.spans(data, entry_state["mode"], entry_state["depth"]))
    closed_count = sum(span.mode == braces.OUTSIDE for span in spans)
    if entry_state["ends_in_tail"] and closed_count == len(spans):
        spans.append(braces.Span(len(data), len(data), braces.OUTSIDE, 0))
    starts, ends, modes, depths = np.array(spans, np.int64).reshape(-1, 4).T
    span_indices = np.arange(len(spans))
    is_whole = (span_indices < closed_count) & (
        (span_indices > 0) | (entry_state["mode"] == braces.OUTSIDE)
    )
    is_tail = (span_indices == closed_count) & entry_state["ends_in_tail"]
    chunk_ends = pc.binary_length(chunks.field("body")).to_numpy().cumsum()
    last_chunk_indices = np.where(
        is_tail, len(chunks) - 1, np.searchsorted(chunk_ends, ends)
    )
    return {
        name: chunks.field(name).take(last_chunk_indices)
        for name in ("chunk_no", "arrived_at")
    } | {
        "object_no": entry_state["object_no"] + span_indices,
        "start_byte": entry_state["start_byte"] + starts,
        "body": [data[span.start : span.end] for span in spans],
        "kind": np.select([is_whole, is_tail], ["whole", "tail"], "part"),
        "mode": modes.astype(np.int32),
        "depth": depths,
    }
