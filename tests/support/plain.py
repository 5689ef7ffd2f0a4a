"""Simple, non-vectorized reference implementations of the wire formats and scoring."""

import io
import json
import math
import re
import struct
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, StructType

from groundswell.schema import DOUBLE, LONG, RECORD, SERVICES, TEXT

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class RawJsonNumber(str):
    """The source text of an unquoted JSON number."""


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def field(record, path):
    for name in path.split("."):
        record = None if record is None else record.get(name)
    return record


def encode_varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def to_avro(value, data_type=RECORD):
    if isinstance(data_type, StructType):
        values = ((value.get(f.name), f.dataType) for f in data_type)
        return b"".join(
            b"\0" if v is None else b"\2" + to_avro(v, t) for v, t in values
        )
    if isinstance(data_type, ArrayType):
        items = [
            to_avro(item, data_type.elementType) for item in value if item is not None
        ]
        return (encode_varint(len(items)) if items else b"") + b"".join(items) + b"\0"
    if data_type == TEXT:
        return encode_varint(len(value.encode())) + value.encode()
    return encode_varint(value) if data_type == LONG else struct.pack("<d", value)


def from_avro(payload):
    """Decode an Avro payload, returning None unless it holds exactly one valid record."""
    buffer = io.BytesIO(payload or b"")

    def read_bytes(size):
        if not 0 <= size <= len(payload or b"") - buffer.tell():
            raise ValueError
        return buffer.read(size)

    def read(data_type):
        if isinstance(data_type, StructType):
            return {f.name: read_optional(f.dataType) for f in data_type}
        if isinstance(data_type, ArrayType):
            items = []
            while count := read(LONG):
                if count < 0:
                    read(LONG)
                items += [read(data_type.elementType) for _ in range(abs(count))]
            return items
        if data_type == TEXT:
            return read_bytes(read(LONG)).decode(errors="replace")
        if data_type == DOUBLE:
            return struct.unpack("<d", read_bytes(8))[0]
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag = (zigzag | (byte & 0x7F) << shift) % 2**64
            if byte < 0x80:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError

    def read_optional(data_type):
        branch = read(LONG)
        if branch not in (0, 1):
            raise ValueError
        return read(data_type) if branch else None

    try:
        record = read(RECORD)
    except ValueError:
        return None
    return None if buffer.read() else record


def parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def from_json(text):
    """Parse a JSON record, returning (record, None) on success or (None, reason) on failure."""

    def convert(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, StructType) and isinstance(value, dict):
            return {f.name: convert(value.get(f.name), f.dataType) for f in data_type}
        if (
            isinstance(data_type, ArrayType)
            and isinstance(value, list)
            and None not in value
        ):
            return [convert(item, data_type.elementType) for item in value]
        if data_type == TEXT and type(value) is str:
            return value
        pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
        if isinstance(value, str) and re.fullmatch(pattern, value):
            number = Decimal(value)
            if data_type == DOUBLE:
                return float(value)
            if (
                data_type == LONG
                and -(2**63) <= number < 2**63
                and number == int(number)
            ):
                return int(number)
        raise TypeError

    document = parse_object(text)
    if document is None:
        return None, "malformed" if text.strip(" \t\r\n") else "blank"
    try:
        return convert(document, RECORD), None
    except TypeError:
        return None, "wrong_type"


def frame(data):
    """Return the byte spans of complete JSON objects and the length of any trailing partial one."""
    spans = []
    depth = 0
    start = 0
    in_string = False
    escaped = False
    for offset, char in enumerate(data.decode("latin-1")):
        if in_string:
            in_string = escaped or char != '"'
            escaped = char == "\\" and not escaped
        elif char == "{":
            start = start if depth else offset
            depth = depth + 1
        elif depth and char == '"':
            in_string = True
        elif depth and char == "}":
            depth -= 1
            if not depth:
                spans.append((start, offset + 1))
    return spans, len(data) - start if depth else 0


def group_by_connection(chunks):
    connections = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["chunk_no"]):
        connections[chunk["connection_id"]].append(chunk)
    return connections


def framed_objects(chunks):
    for connection_id, connection_chunks in group_by_connection(chunks).items():
        data = b"".join(chunk["body"] for chunk in connection_chunks)
        arrival_times = [
            chunk["arrived_at"] for chunk in connection_chunks for _ in chunk["body"]
        ]
        for object_no, (start, end) in enumerate(frame(data)[0], start=1):
            yield {
                "connection_id": connection_id,
                "object_no": object_no,
                "start_byte": start,
                "object_text": data[start:end].decode(errors="replace"),
                "arrived_at": arrival_times[end - 1],
            }


def flat(record):
    """Flatten a nested record into the row format used by the reports."""
    row = {
        name: record[name]
        for name in ("visibility", "response", "guests", "rsvp_id", "mtime")
    }
    for parent in ("venue", "member", "event", "group"):
        row |= {
            name: field(record, f"{parent}.{name}")
            for name in RECORD[parent].dataType.names
        }
    services = row.pop("other_services")
    topics = row.pop("group_topics")
    row |= {service: field(services, f"{service}.identifier") for service in SERVICES}
    row |= {
        "event_time": row.pop("time"),
        "topic_count": None,
        "urlkeys": None,
        "topics": None,
    }
    if topics is not None:
        row["topic_count"] = len(topics)
        for column, name in (("urlkeys", "urlkey"), ("topics", "topic_name")):
            row[column] = "|".join(
                topic[name] for topic in topics if topic[name] is not None
            )
    return row


def archived_record(row):
    """Convert an archive row to a record in the wire schema."""
    group = row["grp"]
    if field(group, "group_topics"):
        group = group | {
            "group_topics": [t for t in group["group_topics"] if t is not None]
        }
    return {name: group if name == "group" else row[name] for name in RECORD.names}


def compute_score_history(arrivals):
    """Yield score updates for (arrival time, record) pairs, which must be in arrival order."""
    batches = defaultdict(list)
    for arrived_at, record in arrivals:
        event_id = field(record, "event.event_id")
        if (
            event_id is not None
            and record["response"] == "yes"
            and record["mtime"] is not None
        ):
            batches[event_id, (arrived_at - EPOCH) // timedelta(seconds=10)].append(
                record
            )
    state = {}
    for (event_id, batch_no), records in sorted(batches.items()):
        latest_mtime = max(record["mtime"] for record in records)
        score, previous_mtime, count = state.get(event_id, (0.0, latest_mtime, 0))
        half_lives = int((latest_mtime - previous_mtime) / 10_000)
        score = score * (
            math.inf if half_lives < -1023 else 0.5**half_lives
        ) + 0.5 * len(records)
        state[event_id] = score, latest_mtime, count + len(records)
        yield {
            "event_id": event_id,
            "batch_no": batch_no,
            "topics": flat(records[0])["topics"],
            "score": score,
            "last_mtime": latest_mtime,
            "yes_count": count + len(records),
        }
