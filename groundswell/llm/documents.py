"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.operators.skew import fits_broadcast
from groundswell.session import temporary_settings
from groundswell.sources.tables import repartition_if_few_splits
from groundswell.storage import materialize, materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each batch of texts is copied several times off-heap, and workers do not release that memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<table_name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Load a table whose rows are expensive to process, repartitioning it if it has few splits."""
    return repartition_if_few_splits(
        load(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_by` value for each non-null `key`.

    Ties go to the row with the greatest JSON representation. Duplicate keys are found by scanning
    only the key column. If they are few enough to broadcast, only their rows are shuffled, and
    only once regardless of how often the result is read.
    """

    def keep_max_per_key(df: DataFrame) -> DataFrame:
        packed = df.select(key, F.struct("*").alias("row"))
        max_row = F.max_by("row", F.struct(F.col("row")[order_by], F.to_json("row")))
        return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")

    rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = (
        rows.groupBy(key)
        .count()
        .filter("count > 1")
        .select(F.col(key).alias("repeated"))
    )
    if not duplicate_keys.count():
        return rows
    duplicate_keys = stored(duplicate_keys)
    if not fits_broadcast(duplicate_keys):
        return keep_max_per_key(rows)
    unique_rows, duplicate_rows = (
        rows.join(
            F.broadcast(duplicate_keys), rows[key] == duplicate_keys["repeated"], how
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(materialize(keep_max_per_key(duplicate_rows)))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate by `doc_id` and select it, `text` (empty if null) and any `extra_cols`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and pack all columns into a `document` struct to avoid join name clashes."""
    return docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("document"))


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` texts with a non-null `label_col`, added as the boolean `label`.

    The ids with the lowest hashes are selected, so the sample is deterministic. If a document has
    several labels, the maximum is used.
    """
    grouped_labels = labels.filter(F.col(label_col).isNotNull()).groupBy(
        F.col("doc_id").cast("long")
    )
    doc_labels = grouped_labels.agg(F.max(F.col(label_col).cast("boolean"))).toDF(
        "doc_id", "label"
    )
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return texts.join(F.broadcast(stored(sample)), "doc_id")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared scratch storage and clean up their shuffle files.

    Arrow batches sent to Python workers are limited to a few megabytes.
    """
    with temporary_settings(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
    ):
        return materialize_as_table(rows)


def join_with_auto_broadcast(
    rows: DataFrame, lookup: DataFrame, how: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Join wide `rows` to a narrow `lookup`, broadcasting it if its materialized size allows."""
    lookup = stored(lookup)
    right = F.broadcast(lookup) if fits_broadcast(lookup) else lookup
    return rows.join(right, list(keys), how)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Otherwise the optimizer may inline the column into a lambda and recompute it for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
