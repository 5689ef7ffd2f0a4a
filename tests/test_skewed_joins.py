"""Tests that salted and tiled joins return the same rows as regular joins."""

import pytest
from pyspark.sql import functions as F

from groundswell.operators import skew
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, rows, how):
    with_nulls_df = rows.withColumn("key", F.when(F.col("value") > 20, F.col("key")))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], ["key", "found"]
    )
    joined_df = skew.skew_aware_join(with_nulls_df, lookup_df, ["key"], "step", how)
    assert_same_rows(joined_df, with_nulls_df.join(lookup_df, "key", how))


def test_salting_splits_hot_keys_without_dropping_rows(rows, monkeypatch):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 2)
    hot_keys = skew.HotKeys(rows, ["key"])
    joined_df = hot_keys.spread(rows, "step").join(
        hot_keys.copy(rows.select("key").distinct()), hot_keys.join_keys
    )
    group_sizes = [
        row["count"] for row in joined_df.groupBy(*hot_keys.join_keys).count().collect()
    ]
    assert sum(group_sizes) == 600 and max(group_sizes) < 40


def test_tiled_join_matches_regular_join(rows):
    left_df = rows.filter("value < 10").selectExpr("key", "step AS a")
    right_df = rows.filter("value > 80").selectExpr("key", "step AS b")
    assert_same_rows(
        skew.tiled_join(left_df, right_df, "key", "a", "b"),
        left_df.join(right_df, "key"),
    )
