"""Strict JSON decoding: a type mismatch at any depth rejects the whole record.

`from_json` alone is not enough for validation. It coerces numbers to strings, rejects quoted
numbers and ignores anything after the first object. It is therefore only used for input that
matches the record schema, where none of these cases can occur. That covers nearly all of a healthy
feed. Only the remaining input leaves the JVM, to be validated field by field in a Python UDF.
"""

import json
import re
from collections.abc import Callable
from decimal import Decimal, InvalidOperation
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from groundswell.schema import DOUBLE, LONG, RECORD, TEXT, struct

_CORRUPT_RECORD_FIELD = StructField("_corrupt", TEXT)
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
    "allowSingleQuotes": "false",
}
_PARSE_RESULT_SCHEMA = struct(record=RECORD, reason=TEXT)
_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def matches_record_schema(text: Column) -> Column:
    """Check that `text` is one JSON object with only known fields, each null or correctly typed.

    Validation of commas, digits and escapes is left to the parser.
    """
    return text.rlike(rf"\A[ \t\r\n]*+{_build_type_pattern(RECORD)}[ \t\r\n]*+\z")


def parse_conforming_json(text: Column) -> Column:
    """Parse schema-conforming JSON for `extract_valid_record`; null for any other input."""
    parsed = F.from_json(
        text, StructType([*RECORD, _CORRUPT_RECORD_FIELD]), _PARSER_OPTIONS
    )
    return F.when(matches_record_schema(text), parsed)


def extract_valid_record(parsed: Column) -> Column:
    """Return the record from `parse_conforming_json`; null if the parser marked it as corrupt."""
    return F.when(
        parsed[_CORRUPT_RECORD_FIELD.name].isNull(),
        parsed.dropFields(_CORRUPT_RECORD_FIELD.name),
    )


def verdict(text: Column) -> Column:
    """Parse JSON into a struct of either the `record` or a rejection `reason`; null for null input."""

    @F.arrow_udf(_PARSE_RESULT_SCHEMA)
    def parse_json_batch(texts: pa.Array) -> pa.Array:
        convert = _build_converter(RECORD)
        results = [
            None if text is None else _parse_and_validate(text, convert)
            for text in texts.to_pylist()
        ]
        return pa.array(results, to_arrow_type(_PARSE_RESULT_SCHEMA))

    return parse_json_batch(text)


def _build_type_pattern(data_type: DataType) -> str:
    """Build a regex for JSON values of `data_type`. It never backtracks, so runs in linear time."""
    if isinstance(data_type, StructType):
        field_patterns = (
            rf'{f.name}"\s*+:\s*+(?>{_build_type_pattern(f.dataType)}|null)'
            for f in data_type
        )
        return rf'\{{\s*+(?:"(?>{"|".join(field_patterns)})[,\s]*+)*+\}}'
    if isinstance(data_type, ArrayType):
        return rf"\[\s*+(?:{_build_type_pattern(data_type.elementType)}[,\s]*+)*+\]"
    return (
        r'"[^"\\]*+(?:\\.[^"\\]*+)*+"' if data_type == TEXT else r"[-0-9][-+.0-9eE]*+"
    )


class _BareNumber(str):
    """The source text of an unquoted JSON number."""


def _parse_and_validate(text: str, convert: Callable) -> tuple[dict | None, str | None]:
    try:
        # `int` rejects NaN and Infinity, which the parser would otherwise accept.
        value = json.loads(
            text, parse_int=_BareNumber, parse_float=_BareNumber, parse_constant=int
        )
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict):
        return None, "malformed" if text.strip(" \t\r\n") else "blank"
    try:
        return convert(value), None
    except (TypeError, InvalidOperation):
        return None, "wrong_type"


def _build_converter(data_type: DataType) -> Callable:
    """Build a converter from parsed JSON to `data_type` that raises TypeError on a mismatch."""
    if isinstance(data_type, StructType):
        field_converters = {
            field.name: _build_converter(field.dataType) for field in data_type
        }
        return lambda value: {
            name: field_converters[name](field_value)
            for name, field_value in _require_type(dict, value).items()
            if name in field_converters and field_value is not None
        }
    if isinstance(data_type, ArrayType):
        convert = _build_converter(data_type.elementType)
        return lambda value: [convert(item) for item in _require_type(list, value)]
    return {TEXT: _to_text, DOUBLE: _to_double, LONG: _to_long}[data_type]


def _require_type(expected_type: type, value: Any) -> Any:
    if type(value) is not expected_type:
        raise TypeError(f"not a {expected_type.__name__}")
    return value


def _require_numeric_text(value: object) -> str:
    if not (isinstance(value, str) and _NUMBER_PATTERN.fullmatch(value)):
        raise TypeError("not a number")
    return value


def _to_text(value: object) -> bytes:
    return _require_type(str, value).encode(errors="replace")


def _to_double(value: object) -> float:
    return float(_require_numeric_text(value))


def _to_long(value: object) -> int:
    number = Decimal(_require_numeric_text(value))
    if not (-(2**63) <= number < 2**63 and number == int(number)):
        raise TypeError("not a whole number of 64 bits")
    return int(number)
