from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from groundswell.llm import mixing
from groundswell.llm.mixing import apply_mix, plan_mix, cyclic_weights
from tests.llm import plain
from tests.llm.corpora import collect_by_id, documents
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def sourced(spark):
    """Documents with skewed, tiny, empty and null sources, and names that sort differently in UTF-16."""
    rng = Random(5)
    sources = ["hot"] * 500 + ["B", "a", "~", "￮", "😀", None] * 150 + ["", "", "tiny"]
    texts = ["w " * rng.randint(0, 40) for _ in sources] + [None, ""]
    grades = [
        rng.choice([1.0, 3.0, 0.0, None, float("nan"), float("inf")]) for _ in texts
    ]
    columns = {"source": [*sources, "wordless", "wordless"], "grade": grades}
    return documents(spark, dict(enumerate(texts)), **columns).cache()


@pytest.fixture(scope="module")
def plan(sourced):
    return plan_mix(sourced, cyclic_weights([5, 2, 1]), F.col("grade")).cache()


def test_sources_reach_targets_using_full_epochs_first(plan):
    rows = collect_rows(plan)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = plain.source_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["hot"] < sizes["hot"]
    for row in rows:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] - targets[source] // max(sizes[source], 1) in (0, 1)
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert abs(sampled_sizes[source] - targets[source]) <= 20


def test_plan_is_independent_of_prefix_sum_block_count(sourced, plan, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_BLOCKS", 0)
    single_block_plan = plan_mix(
        sourced.repartition(5), cyclic_weights([5, 2, 1]), F.col("grade")
    )
    assert collect_by_id(single_block_plan) == collect_by_id(plan)


def test_apply_mix_emits_one_row_per_copy(sourced, plan):
    mixed_df = apply_mix(sourced.withColumn("epoch", F.lit("replaced")), plan)
    expected = [
        (n, epoch + 1)
        for n, row in collect_by_id(plan).items()
        for epoch in range(row["copies"])
    ]
    assert mixed_df.columns == [*sourced.columns, "epoch"]
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source"
    )
    quality = F.lit([1.0, 4.0, 0.0])[(F.col("doc_id") % 3).cast("int")]
    plan = plan_mix(docs, F.lit(1), quality, share=0.25)
    rates_df = plan.groupBy(F.col("doc_id") % 3).avg("copies")
    low_rate, high_rate, zero_weight_rate = (
        rate for _, rate in sorted(rates_df.collect())
    )
    # For any cutoff, a sampling key with weight w exceeds it with probability p ** w.
    assert (
        1 - high_rate == pytest.approx((1 - low_rate) ** 4, abs=0.03)
        and zero_weight_rate == 0
    )
    assert low_rate + high_rate == pytest.approx(0.75)
