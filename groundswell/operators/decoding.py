"""Decode JSON text and Avro payloads into typed records, and encode records as messages."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from groundswell.functions import strict_json
from groundswell.functions.avro import from_payload, to_payload
from groundswell.functions.records import all_not_null
from groundswell.operators.answers import to_answers
from groundswell.operators.framing import frame_texts
from groundswell.schema import RECORD

# Headers that other producers prepend to an Avro record, as (magic bytes, header size).
ENVELOPE_HEADERS = {
    "registry_header": (b"\x00", 5),
    "single_object_header": (b"\xc3\x01", 10),
}


def decode_json(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Parse the JSON in `text_col`, adding `record` and `reason`. Exactly one of them is null.

    The rejection reason is 'blank', 'malformed' (not exactly one JSON object) or 'wrong_type' (a
    known field at any depth). Unknown fields are ignored, and duplicate keys keep the last value.
    """
    body = F.coalesce(text_col, F.lit(""))
    valid_record = F.col("_clean")
    decoded = (
        add_optimizer_barrier(df, text_col)
        .withColumn("_parsed", strict_json.parse_conforming_json(body))
        .withColumn("_clean", strict_json.extract_valid_record(F.col("_parsed")))
        .withColumn(
            "_verdict", strict_json.verdict(F.when(valid_record.isNull(), body))
        )
        .withColumn("record", F.coalesce(valid_record, "_verdict.record"))
        .select(*df.columns, "record", "_verdict.reason")
    )
    return add_optimizer_barrier(decoded, "record", "reason")


def recover_answers(rejected_lines: DataFrame) -> DataFrame:
    """Extract valid records from rejected lines.

    Objects without an `rsvp_id` are dropped, since they are fragments or errors.
    """
    objects = frame_texts(rejected_lines.drop("reason"))
    return to_answers(decode_json(objects, "object_text")).filter(
        all_not_null("rsvp_id")
    )


def decode_avro(messages: DataFrame, fields: Iterable[str] = RECORD.names) -> DataFrame:
    """Decode the dotted paths in `fields` into `record`, which is null if `payload` is invalid."""
    return add_optimizer_barrier(
        messages.withColumn("record", from_payload("payload", fields)), "record"
    )


def decode_fallback_formats(messages: DataFrame) -> DataFrame:
    """Decode payloads that are not plain Avro, adding `payload_format` and `record`.

    The format is a key of `ENVELOPE_HEADERS` or 'json' on success, else 'empty' or 'unreadable'.
    """
    payload = F.col("payload")

    def parse_envelope(header: str) -> Column:
        magic, header_size = ENVELOPE_HEADERS[header]
        avro_body = F.substr(payload, F.lit(header_size + 1))
        parsed = F.struct(F.lit(header).alias("name"), avro_body.alias("rest"))
        return F.when(F.substring(payload, 1, len(magic)) == F.lit(magic), parsed)

    envelope = F.coalesce(*map(parse_envelope, ENVELOPE_HEADERS))
    json_decoded = decode_json(
        messages.withColumn("body", F.make_valid_utf8(payload.cast("string")))
    )
    payload_format = (
        F.when(F.isnotnull("_unwrapped"), envelope["name"])
        .when(F.isnotnull("record"), "json")
        .when(F.octet_length(payload) > 0, "unreadable")
        .otherwise("empty")
    )
    return json_decoded.withColumn("_unwrapped", from_payload(envelope["rest"])).select(
        *messages.columns,
        payload_format.alias("payload_format"),
        F.coalesce("_unwrapped", "record").alias("record"),
    )


def with_decoded_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the dotted paths in `fields` as flat columns, null where `payload` is invalid."""
    return to_answers(decode_avro(messages, fields))


def encode_messages(records: DataFrame) -> DataFrame:
    """Encode `record` as an Avro `payload`, with a random `message_key` to avoid hot-event skew."""
    return records.withColumns(
        {"message_key": F.expr("uuid()"), "payload": to_payload("record")}
    )


def payload_digest() -> list[Column]:
    """Return the size and SHA-256 of `payload`, for display instead of the raw bytes."""
    size = F.octet_length("payload").cast("long")
    return [size.alias("payload_size"), F.sha2("payload", 256).alias("payload_sha256")]


def record_fingerprint() -> Column:
    """Hash the serializable content of `record`, distinguishing null from empty at every depth."""

    def build_hash_inputs(path: str, data_type: DataType) -> Iterator[str]:
        yield f"isnull({path})"
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from build_hash_inputs(f"{path}.{field.name}", field.dataType)
        elif isinstance(data_type, ArrayType):
            # xxhash64 skips nulls, so null elements, which cannot be serialized, are ignored.
            item_inputs = ", ".join(build_hash_inputs("item", data_type.elementType))
            yield f"transform({path}, item -> nvl2(item, xxhash64({item_inputs}), NULL))"
        else:
            yield path

    return F.expr(f"xxhash64({', '.join(build_hash_inputs('record', RECORD))})")


def add_optimizer_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Return the same rows, but stop Spark from pushing expressions on `cols` below this point.

    Otherwise it would inline an expensive expression into every filter on its result, and into
    every branch of a union.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols))))
