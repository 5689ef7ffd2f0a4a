"""Window functions over groups too large for one task.

Each group is split into blocks by ranges of an integer column that is unique within the group. One
window runs inside each block, and a second, over one row per block, carries values across block
boundaries. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundswell.functions.times import floor_div

BLOCK_WIDTH = 1 << 18


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, *cols: str, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Add `previous`: a struct of `order` and `cols` from the preceding row, or null."""
    across_blocks, within_block = _windows(keys, order)
    values = F.struct(order, *cols)
    previous_block_last = F.lag(F.max_by(values, order)).over(across_blocks)
    previous_row = F.coalesce(F.lag(values).over(within_block), "_carried")
    return _with_block_carry(
        df, keys, order, width, previous_block_last, previous_row.alias("previous")
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order: str, *cols: str, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Add `next`: a struct of `order` and `cols` from the following row, or null."""
    across_blocks, within_block = _windows(keys, order)
    values = F.struct(order, *cols)
    next_block_first = F.lead(F.min_by(values, order)).over(across_blocks)
    next_row = F.coalesce(F.lead(values).over(within_block), "_carried")
    return _with_block_carry(
        df, keys, order, width, next_block_first, next_row.alias("next")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    output_col: str,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add `output_col`: the 1-based row number within the group."""
    across_blocks, within_block = _windows(keys, order)
    preceding_count = F.sum(F.count("*")).over(across_blocks) - F.count("*")
    row_number = F.col("_carried") + F.row_number().over(within_block)
    return _with_block_carry(
        df, keys, order, width, preceding_count, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    output_col: str,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add `output_col`: the inclusive running sum of `value_col`, which must not contain nulls."""
    across_blocks, within_block = _windows(keys, order)
    preceding_total = F.sum(F.sum(value_col)).over(across_blocks) - F.sum(value_col)
    running_total = F.col("_carried") + F.sum(value_col).over(within_block)
    return _with_block_carry(
        df, keys, order, width, preceding_total, running_total.alias(output_col)
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    output_col: str,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add `output_col`: the inclusive running maximum of `value_col` within the group."""
    across_blocks, within_block = _windows(keys, order)
    preceding_max = F.max(F.max(value_col)).over(
        across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest("_carried", F.max(value_col).over(within_block))
    return _with_block_carry(
        df, keys, order, width, preceding_max, running_max.alias(output_col)
    )


def _windows(keys: Sequence[str], order: str) -> tuple[WindowSpec, WindowSpec]:
    """Return the window over a group's blocks and the window over a block's rows."""
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    return across_blocks, Window.partitionBy(*keys, "_block").orderBy(order)


def _with_block_carry(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    width: int,
    carry_expr: Column,
    result_expr: Column,
) -> DataFrame:
    """Add `result_expr`, which can reference its block's value of `carry_expr` as `_carried`."""
    with_blocks = df.withColumn("_block", floor_div(F.col(order), width))
    carry_values = with_blocks.groupBy(*keys, "_block").agg(
        carry_expr.alias("_carried")
    )
    return with_blocks.join(carry_values, [*keys, "_block"]).select(
        *df.columns, result_expr
    )
