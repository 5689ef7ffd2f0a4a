"""Linear recurrences, `y = previous y * factor + increment`, which window functions cannot express."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from groundswell.schema import DOUBLE


def with_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    recurrences: Mapping[str, tuple[Column, Column]],
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add one column per named (factor, increment) pair in `recurrences`, plus `extra_cols`.

    A null factor resets the value to the increment. Factors must come from a window over the same
    keys and order, such as a `lag`, so that each key's first factor is null and its rows share a
    partition. Rows are streamed with one state value per column, so no group is held in memory.
    """
    input_exprs = dict(extra_cols or {})
    output_cols = list(recurrences)
    passthrough_cols = list(dict.fromkeys([*df.columns, *input_exprs]))
    for name, (factor, increment) in recurrences.items():
        input_exprs[f"_{name}_factor"] = factor.cast("double")
        input_exprs[f"_{name}_increment"] = increment.cast("double")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = dict.fromkeys(output_cols, 0.0)
        for batch in batches:
            result = batch.select(passthrough_cols)
            for name in output_cols:
                values = _evaluate_recurrence(
                    state[name], batch[f"_{name}_factor"], batch[f"_{name}_increment"]
                )
                state[name] = values[-1] if values else state[name]
                result = result.append_column(name, pa.array(values, pa.float64()))
            yield result

    sorted_df = df.withColumns(input_exprs).sortWithinPartitions(*keys, order)
    fields = [sorted_df.schema[name] for name in passthrough_cols] + [
        StructField(n, DOUBLE) for n in output_cols
    ]
    return sorted_df.mapInArrow(scan_partition, StructType(fields))


def _evaluate_recurrence(
    value: float, factors: pa.Array, increments: pa.Array
) -> list[float]:
    """Evaluate sequentially, because regrouping the products would change where they overflow."""
    columns = (factors.is_valid(), factors, increments)
    steps = zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in columns))
    return [
        value := value * factor + increment if has_factor else increment
        for has_factor, factor, increment in steps
    ]
