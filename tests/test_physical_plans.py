"""Test the physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from groundswell.operators.framing import split_into_fragments
from groundswell.operators.propagation import PartitionedEdges
from groundswell.plans.feed.decoding import decode_json_records
from groundswell.plans.log.messages import message_log_replay
from groundswell.plans.scores.boards import country_top_topics, current_top_events
from groundswell.plans.scores.tuning import late_batch_audit
from groundswell.session import fixed_partitioning
from groundswell.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scoring_prunes_columns_and_pushes_down_filters(spark, shared_dir, plan_of):
    plan = plan_of(late_batch_audit(spark, shared_dir), "formatted")
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<arrived_at:timestamp,response:string,mtime:bigint,event:struct<event_id:string>>"
    ]
    assert "EqualTo(response,yes)" in plan and "partial_count" in plan


def test_leaderboards_apply_limit_before_shuffle(spark, shared_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(country_top_topics(spark, shared_dir))
    )
    assert "TakeOrderedAndProject" in plan_of(current_top_events(spark, shared_dir))


@pytest.mark.parametrize("job", [decode_json_records, message_log_replay])
def test_each_row_is_decoded_once(spark, shared_dir, plan_of, job):
    plan = plan_of(job(spark, shared_dir))
    assert plan.count("ArrowEvalPython") == 1 and plan.count("from_json") <= 1
    assert "BatchEvalPython" not in plan and "Exchange" not in plan


def test_framing_shuffles_payload_once(spark, shared_dir, plan_of):
    with fixed_partitioning(spark, 100_000):
        plan = plan_of(
            split_into_fragments(load_table(spark, shared_dir, "feed_chunks"))
        )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*body", plan)) == 1
        and "ReusedExchange" in plan
    )


def test_propagation_shuffles_values_but_not_edges(spark, plan_of):
    with fixed_partitioning(spark, 100_000):
        edges = PartitionedEdges(
            spark.range(100).selectExpr("id % 10 AS node", "id % 7 AS target")
        )
        values_df = spark.range(10).selectExpr("id AS node", "1L AS value")
        for _ in range(3):
            values_df = (
                edges.carry(values_df)
                .groupBy("node")
                .agg(F.sum("value").alias("value"))
            )
        assert plan_of(values_df).count("Exchange") == 1 + 3
