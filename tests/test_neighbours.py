"""Test nearest-neighbour search against a brute-force comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groundswell.learning import neighbours
from groundswell.operators.ranking import top


def assert_matches_brute_force(spark, query_vectors, item_vectors, biases):
    queries = {
        "query": range(len(query_vectors)),
        "vector": query_vectors.tolist(),
        "wanted": [5] * len(query_vectors),
    }
    items = {
        "item": range(len(item_vectors)),
        "vector": item_vectors.tolist(),
        "bonus": biases,
    }
    dfs = (spark.createDataFrame(pa.table(data)) for data in (queries, items))
    top_k_df = top(
        neighbours.find_candidate_pairs(*dfs), 5, ["query"], [F.desc("score"), "item"]
    )
    actual = (
        top_k_df.orderBy("query", "place").toArrow()["item"].to_numpy().reshape(-1, 5)
    )
    scores = (query_vectors @ item_vectors.T + biases).round(9)
    assert (actual == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()


@pytest.mark.parametrize("dimensions, most_members", [(32, 1), (16, 50), (2, 3)])
def test_top_k_is_exact_on_large_item_sets(spark, dimensions, most_members):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_200, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    biases = np.log(rng.integers(1, most_members + 1, 20_000))
    assert_matches_brute_force(spark, 5 * vectors[:200], vectors[200:], biases)


def test_ties_break_by_lowest_item_id_across_tiles_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 40)
    monkeypatch.setattr(neighbours, "TILE_ITEMS", 1000)
    vectors = np.random.default_rng(2).integers(-1, 2, (3100, 3)).astype(float)
    assert_matches_brute_force(spark, vectors[:100], vectors[100:], np.zeros(3000))


def test_only_queries_unresolved_by_first_tile_are_shuffled(spark, monkeypatch):
    """The first tile's items share a direction, so the ten opposite queries remain unresolved."""
    monkeypatch.setattr(neighbours, "TILE_ITEMS", 100)
    original_tiled_pairs = neighbours._tiled_pairs
    shuffled_counts = []

    def spy_tiled_pairs(queries_df, *args):
        shuffled_counts.append(queries_df.count())
        return original_tiled_pairs(queries_df, *args)

    monkeypatch.setattr(neighbours, "_tiled_pairs", spy_tiled_pairs)
    angles = np.append(np.linspace(-0.1, 0.1, 100), np.linspace(0, 6, 400))
    item_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    query_vectors = 5 * np.vstack([item_vectors[:90], -item_vectors[90:100]])
    assert_matches_brute_force(
        spark, query_vectors, item_vectors, np.repeat([2.0, 0.0], [100, 400])
    )
    assert_matches_brute_force(spark, query_vectors, item_vectors[:100], np.zeros(100))
    assert shuffled_counts == [10, 0]
