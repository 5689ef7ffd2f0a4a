"""Detect schema drift: fields in raw JSON that are not in the record schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from groundswell.functions.strict_json import matches_record_schema
from groundswell.operators.decoding import add_optimizer_barrier
from groundswell.schema import RECORD
from groundswell.session import temporary_settings
from groundswell.storage import materialize

# Maps Spark variant types to JSON type names. All unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def find_unknown_fields(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last arrival per unknown `field_path` and `json_type`.

    Every line that is exactly one JSON object counts, even if a known field has the wrong type.
    Lines that match the record schema have no unknown fields, so they are skipped without parsing.
    """
    nonconforming_lines = add_optimizer_barrier(lines, "body").filter(
        ~matches_record_schema(F.col("body"))
    )
    unknown_fields = F.array_distinct(
        F.flatten(F.array_compact(F.array(*_unknown_fields_per_struct(RECORD))))
    )
    with temporary_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            _with_document(nonconforming_lines)
            .select("arrived_at", F.inline(unknown_fields))
            .groupBy("field_path", "json_type")
            .agg(
                F.count("*").alias("line_count"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
        )


def _with_document(lines: DataFrame) -> DataFrame:
    """Add `document`: the body parsed as a variant, or null if it is not exactly one object.

    The parser ignores trailing text. To detect it, the body is wrapped in an array and followed by
    its own hash as a sentinel.
    """
    sentinel = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("listed", "$[1]", "bigint") == sentinel
    is_single_object = is_single_value & F.col("body").rlike(r"^\s*\{")
    document = F.when(is_single_object, F.variant_get("listed", "$[0]", "variant"))
    return lines.withColumn("listed", F.try_parse_json(wrapped_body)).withColumn(
        "document", document
    )


def _unknown_fields_per_struct(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[Column]:
    """Recursively yield an array column of unknown fields for each struct in the schema."""
    json_path = ".".join(("$", *path))
    if isinstance(data_type, ArrayType):
        objects = F.try_variant_get(
            "document", json_path, "array<map<string, variant>>"
        )
        data_type = data_type.elementType
    elif isinstance(data_type, StructType):
        objects = F.array(
            F.try_variant_get("document", json_path, "map<string, variant>")
        )
    else:
        return

    def describe_field(entry: Column) -> Column:
        field_path = F.concat_ws(".", *map(F.lit, path), entry["key"]).alias(
            "field_path"
        )
        return F.struct(field_path, _json_type(entry["value"]).alias("json_type"))

    entries = F.flatten(F.transform(F.array_compact(objects), F.map_entries))
    yield F.transform(
        F.filter(entries, lambda e: ~e["key"].isin(data_type.names)), describe_field
    )
    for field in data_type:
        yield from _unknown_fields_per_struct(field.dataType, (*path, field.name))


def _json_type(value: Column) -> Column:
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number")
    )
