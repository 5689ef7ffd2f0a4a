"""Check that skew-handling operators match their standard equivalents."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groundswell.operators import combining, components, offsets, ordered, overlap
from groundswell.operators.ranking import score_ordering, top, with_global_rank
from groundswell.operators.recurrence import with_recurrences
from groundswell.operators.skew import fits_broadcast
from groundswell.session import temporary_settings
from tests.support.compare import assert_same_rows


@pytest.fixture
def tiny_arrow_batches(spark):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


def test_blockwise_windows_match_native_windows(rows):
    window = Window.partitionBy("key").orderBy("step")
    step_value = F.struct("step", "value")
    common_args = rows, ["key"], "step"
    for actual_df, native_expr in [
        (ordered.with_previous(*common_args, "value", width=16), F.lag(step_value)),
        (ordered.with_next(*common_args, "value", width=16), F.lead(step_value)),
        (ordered.with_row_number(*common_args, "result", width=16), F.row_number()),
        (
            ordered.with_running_max(*common_args, "value", "result", width=16),
            F.max("value"),
        ),
        (
            ordered.with_running_total(*common_args, "value", "result", width=16),
            F.sum("value"),
        ),
    ]:
        assert_same_rows(
            actual_df, rows.withColumn(actual_df.columns[-1], native_expr.over(window))
        )


@pytest.mark.parametrize(
    "value", ["repeat('é', 2000000)", "array(repeat('x', 4000000))"]
)
def test_broadcast_check_accounts_for_row_size(spark, value):
    df = spark.range(10).selectExpr("id", f"{value} AS value")
    assert fits_broadcast(df.filter("id < 2")) and not fits_broadcast(df)


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_connected_components_merges_long_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(combining, "STRETCH_BYTES", 1)
    nodes = Random(10).sample(range(10_000), 400)
    chains = nodes[:300], nodes[300:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0])
    ]
    roots_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(roots_df.collect()) == expected


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_recurrence_carries_state_across_arrow_batches(rows):
    window = Window.partitionBy("key").orderBy("step")
    factor = F.when(F.lag("step").over(window).isNotNull(), 1)
    totals_df = with_recurrences(
        rows, ["key"], "step", {"total": (factor, F.col("value"))}
    )
    assert_same_rows(
        totals_df, rows.withColumn("total", F.sum("value").over(window).cast("double"))
    )


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_pre_aggregation_preserves_totals_and_first_row(rows, monkeypatch):
    monkeypatch.setattr(combining, "STRETCH_BYTES", 1500)
    input_df = rows.withColumn(
        "note", F.expr("if(step % 2 = 0, array(string(step)), NULL)")
    )
    partial_df = combining.pre_aggregate(input_df, ["key"], ["step"], {"value": "sum"})
    aggs = F.sum("value"), F.min("step"), F.min_by("note", "step")
    assert partial_df.count() < 400
    assert_same_rows(
        partial_df.groupBy("key").agg(*aggs), input_df.groupBy("key").agg(*aggs)
    )
    first_rows_df = top(input_df, 1, ["key"], ["step"]).drop("place")
    assert_same_rows(
        combining.first_per_key(input_df, ["key"], ["step"]), first_rows_df
    )


def test_first_per_key_reduces_in_bounded_batches(spark):
    def reduce_with_size_check(table, *args):
        assert len(table) <= 500
        return reduce_by_key(table, *args)

    reduce_by_key = combining.reduce_by_key
    df = spark.range(10_000, numPartitions=20)
    with patch.object(combining, "reduce_by_key", reduce_with_size_check):
        assert combining.first_per_key(df, ["id"], ["id"]).count() == 10_000


def test_identical_sets_are_counted_without_pairwise_expansion(spark):
    identical_sets_df = spark.range(400_000).selectExpr(
        "id div 2 AS set_id", "id % 2 AS element"
    )
    counts_df = (
        overlap.count_neighbours(identical_sets_df).groupBy("neighbour_count").count()
    )
    assert counts_df.collect() == [(199_999, 200_000)]


def test_both_overlap_joins_are_tiled(spark):
    sets_df = spark.range(30).selectExpr("id % 3 AS set_id", "id div 3 AS element")
    with patch.object(overlap, "tiled_join", wraps=overlap.tiled_join) as join_spy:
        pairs_df = overlap.find_overlapping_pairs(sets_df, least_shared=4)
    assert [call.args[2] for call in join_spy.call_args_list] == ["element", "earlier"]
    assert [pair.shared for pair in pairs_df.collect()] == [10, 10, 10]


def test_lag_is_not_quadratic_in_consumer_count(spark):
    log_df = spark.range(20).selectExpr(
        "0L partition_no", "id * 100 offset_no", "now() arrived_at"
    )
    commits_df = spark.range(2000).selectExpr(
        "string(id) AS consumer_name",
        "0L AS partition_no",
        "id AS offset_no",
        "now() AS stored_at",
    )
    df_class = type(log_df)
    with patch.object(
        df_class, "crossJoin", autospec=True, side_effect=df_class.crossJoin
    ) as join_spy:
        lag_df = offsets.compute_consumer_lag(log_df, commits_df)
    assert [df.count() for df in join_spy.call_args.args] == [2000, 1]
    assert (
        lag_df.filter("pending_messages = 19 - stored_offset div 100").count() == 2000
    )


def test_scores_equal_to_nine_digits_are_ranked_by_name(spark):
    scores = [
        ("b", 0.1 + 0.2),
        ("a", 0.3),
        ("c", 0.300000001),
        ("\U0001f388", 0.0),
        ("￮", 0.0),
    ]
    ranked_df = top(
        spark.createDataFrame(scores, ["name", "score"]),
        4,
        [],
        score_ordering("score", "name"),
    )
    assert [row.name for row in ranked_df.orderBy("place").collect()] == [
        "c",
        "a",
        "b",
        "￮",
    ]


def test_global_rank_orders_by_descending_count(rows):
    ranked_rows = with_global_rank(rows, "value", "step").orderBy("place").collect()
    assert [row.place for row in ranked_rows] == list(range(1, 601))
    assert [row.value for row in ranked_rows] == sorted(
        (row.value for row in ranked_rows), reverse=True
    )
