"""Top-N and global ranking for leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import round_for_ranking
from groundswell.operators.skew import hash_salt

# Rows with the same count are salted across this many bins.
_TIE_BINS = 1024


def score_ordering(score_col: str, tie_breaker: str) -> list[Column]:
    """Return a sort order: descending score rounded to nine digits, then `tie_breaker`."""
    return [round_for_ranking(F.col(score_col)).desc(), F.col(tie_breaker)]


def top(
    df: DataFrame, n: int, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top `n` rows per group, with their 1-based rank as `place`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *other_cols).filter(
        F.col("place") <= n
    )


def with_global_rank(df: DataFrame, count_col: str, id_col: str) -> DataFrame:
    """Add `place`: the global rank by descending `count_col`, breaking ties by a hash of `id_col`.

    Only a histogram of the counts is sorted in a single task. Rows are numbered within its bins.
    """
    binned = df.withColumn("_bin", hash_salt(id_col, _TIE_BINS))
    bin_size = F.count("*")
    preceding_count = (
        F.sum(bin_size).over(Window.orderBy(F.desc(count_col), "_bin")) - bin_size
    )
    bin_offsets = binned.groupBy(count_col, "_bin").agg(preceding_count.alias("_ahead"))
    bin_window = Window.partitionBy(count_col, "_bin").orderBy(id_col)
    rank = F.col("_ahead") + F.row_number().over(bin_window)
    return binned.join(bin_offsets, [count_col, "_bin"]).select(
        *df.columns, rank.alias("place")
    )
