"""Skew-aware joins that keep partitions balanced when a few keys dominate the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from groundswell.storage import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 250_000
# Maximum number of keys to salt. Less frequent keys hold too small a share to cause stragglers.
MOST_HOT_KEYS = 10_000
TILE_ROWS = 1024


def hash_salt(column: str, num_salts: Column | int) -> Column:
    """Hash `column` to a salt in [0, `num_salts`) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_salts)).cast("int")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `rows` is within the broadcast threshold."""
    row_bytes = sum(map(_field_bytes, rows.schema), F.lit(8).cast("long"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


class HotKeys:
    """Join keys with too many rows for a single task, and the number of salt buckets for each.

    Call `spread` on the skewed side and `copy` on the other side, then join on `join_keys`. Hot
    keys are broadcast as hashes, which caps the broadcast at 12 bytes times `MOST_HOT_KEYS`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(
            *(F.col(key).cast(dict(rows.dtypes)[key]) for key in keys)
        )
        num_salts = F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
        skewed_keys = (
            rows.groupBy(self._hash.alias("_hash")).agg(num_salts).filter("_salts > 1")
        )
        hot_keys = materialize(
            skewed_keys.orderBy(F.desc("_salts"), "_hash").limit(MOST_HOT_KEYS)
        )
        self._hot = None if hot_keys.isEmpty() else hot_keys
        self.join_keys = list(keys) if self._hot is None else [*keys, "_salt"]

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the `by` column."""
        return self._salted(rows, hash_salt(by, F.col("_salts")))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(rows, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        return (
            rows.withColumn("_hash", self._hash)
            .join(F.broadcast(self._hot), "_hash", "left")
            .fillna(1, ["_salts"])
            .select(*rows.columns, salt.alias("_salt"))
        )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup` table that has few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled,
    with hot keys salted by `spread_by`.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_keys = HotKeys(rows, keys)
    return (
        hot_keys.spread(rows, spread_by)
        .join(hot_keys.copy(lookup), hot_keys.join_keys, how)
        .drop("_salt")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many join, splitting each key into tiles of about `TILE_ROWS` rows per side."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / TILE_ROWS).alias("_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / TILE_ROWS).alias("_columns"),
    )
    hot_key_grids = materialize(grid_sizes.filter("_rows * _columns > 1"))
    if hot_key_grids.isEmpty():
        return left.join(right, key)

    def assign_tiles(
        rows: DataFrame, id_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid = skew_aware_join(rows, hot_key_grids, [key], id_col, "left").fillna(
            1, ["_rows", "_columns"]
        )
        salted = with_grid.withColumn(
            salt_axis, hash_salt(id_col, F.col(salt_axis)).cast("long")
        )
        return salted.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )

    tile_keys = [key, "_rows", "_columns"]
    # Use a fixed partition count because tiles have small inputs but are expensive to compute.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_left = assign_tiles(left, left_id, "_rows", "_columns").repartition(
        num_partitions, *tile_keys
    )
    return tiled_left.join(
        assign_tiles(right, right_id, "_columns", "_rows"), tile_keys
    ).drop(*tile_keys[1:])


def with_group_size(rows: DataFrame, key: str, name: str, spread_by: str) -> DataFrame:
    """Add a column `name` with the number of rows that share the same `key`."""
    group_sizes = rows.groupBy(key).agg(F.count("*").alias(name))
    return skew_aware_join(rows, group_sizes, [key], spread_by).select(
        *rows.columns, name
    )


def _field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return 8
    return 8 + F.zeroifnull(F.octet_length(F.to_json(field.name)))
