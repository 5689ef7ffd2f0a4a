"""Helpers for comparing tables as multisets of rows."""

import json
import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from groundswell.sources.tables import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_printed_rows(capsys) -> list[dict]:
    """Parse the JSON rows printed to stdout."""
    return [json.loads(line) for line in capsys.readouterr().out.split("\n")[:-1]]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring order and float rounding and treating NaNs as equal."""
    actual, expected = (_normalize_rows(table) for table in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _normalize_rows(table: DataFrame | list[dict]) -> list[dict]:
    rows = collect_rows(table) if isinstance(table, DataFrame) else table
    rows = [{name: _to_utc(row[name]) for name in sorted(row)} for row in rows]
    return sorted(rows, key=_sort_key)


def _sort_key(row: dict) -> tuple[str, str]:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{v:.6e}" if isinstance(v, float) else "" for v in row.values()]
    )


def _to_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-300) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
