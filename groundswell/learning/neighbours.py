"""Exact top-k maximum inner-product search.

The tile of items with the highest bonus is broadcast and searched without shuffling the queries.
Only queries whose results the remaining items could improve are shuffled: each query tile is
cogrouped with each remaining item tile, so a task holds at most one of each. Within a tile, items
are split recursively until no bucket exceeds `BUCKET_SIZE`. A bucket's centroid, radius and maximum
bonus give an upper bound on its scores, and a query prunes only the buckets that cannot reach its
current k-th best score (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
With equal bonuses and unclustered vectors, little is pruned and the search degrades to brute force.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell.operators.skew import hash_salt
from groundswell.schema import DOUBLE, struct
from groundswell.storage import materialize_as_table

BUCKET_SIZE = 256
QUERY_BATCH_SIZE = 1024
TILE_QUERIES = 1 << 16
TILE_ITEMS = 1 << 16
# Scores are rounded to this precision so that floating-point summation order cannot break a tie.
DECIMALS = 9

# Parallel arrays of query indices, item indices and scores.
_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_MATCHES = np.empty(0, int), np.empty(0, int), np.empty(0)


def dot(a: str, b: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )


def find_candidate_pairs(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return `query`-`item` pairs with their `score`: the dot product plus the item's `bonus`.

    Both inputs must be materialized and have a `vector` column. The result includes each query's
    global top `wanted` items. Ties are broken by ascending `item`.
    """
    fields = [queries.schema["query"], items.schema["item"], *struct(score=DOUBLE)]
    schema = StructType(fields).toNullable()
    top_items = items.orderBy(F.desc("bonus"), "item").limit(TILE_ITEMS).toArrow()
    broadcast_items = queries.sparkSession.sparkContext.broadcast(top_items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_batches(batches, broadcast_items.value)

    pairs = queries.withColumn("floor", F.lit(-math.inf)).mapInArrow(
        search_partition, schema
    )
    if len(top_items) < TILE_ITEMS:
        return pairs
    last_bonus, last_item = (top_items[name][-1].as_py() for name in ("bonus", "item"))
    is_later_tie = (F.col("bonus") == last_bonus) & (F.col("item") > last_item)
    remaining_items = items.filter((F.col("bonus") < last_bonus) | is_later_tie)
    pairs = materialize_as_table(pairs)
    unresolved = materialize_as_table(
        _find_unresolved_queries(queries, pairs, remaining_items)
    )
    return pairs.union(_tiled_pairs(unresolved, remaining_items, schema))


def _find_unresolved_queries(
    queries: DataFrame, pairs: DataFrame, items: DataFrame
) -> DataFrame:
    """Return queries whose `floor`, the k-th best score in `pairs`, an item could still reach."""
    norm = F.sqrt(dot("vector", "vector"))
    max_norm, max_bonus = items.agg(F.max(norm), F.max("bonus")).first()
    stats = pairs.groupBy("query").agg(
        F.count("*").alias("found"), F.min("score").alias("least")
    )
    threshold = F.when(
        F.col("found") == F.col("wanted"), F.col("least") - 10.0**-DECIMALS
    )
    with_threshold = queries.join(stats, "query", "left").withColumn(
        "floor", threshold.otherwise(-math.inf)
    )
    return with_threshold.filter(norm * max_norm + max_bonus >= F.col("floor")).drop(
        "found", "least"
    )


def _tiled_pairs(queries: DataFrame, items: DataFrame, layout: StructType) -> DataFrame:
    """Return each query's top `wanted` matches per item tile that score at least its `floor`."""
    num_rows = max(math.ceil(queries.count() / TILE_QUERIES), 1)
    num_cols = max(math.ceil(items.count() / TILE_ITEMS), 1)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiled = (
        queries.withColumn("row", hash_salt("query", num_rows)).withColumn(
            "column", explode_range(num_cols)
        ),
        items.withColumn("row", explode_range(num_rows)).withColumn(
            "column", hash_salt("item", num_cols)
        ),
    )
    # Use an explicit partition count, because tiles are small in bytes but expensive to compute.
    query_tiles, item_tiles = (
        df.repartition(num_rows * num_cols, "row", "column").groupBy("row", "column")
        for df in tiled
    )
    return query_tiles.cogroup(item_tiles).applyInArrow(_search_tile, layout)


def _search_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
    schema = pa.schema(
        {
            "query": queries["query"].type,
            "item": items["item"].type,
            "score": pa.float64(),
        }
    )
    return pa.Table.from_batches(_search_batches(queries.to_batches(), items), schema)


def _search_batches(
    queries: Iterable[pa.RecordBatch], items: pa.Table
) -> Iterator[pa.RecordBatch]:
    items, index = items.sort_by("item"), None
    item_ids = items["item"].combine_chunks()
    for batch in queries:
        for start in range(0, len(batch) if len(items) else 0, QUERY_BATCH_SIZE):
            index = index or _BucketIndex(_to_matrix(items), items["bonus"].to_numpy())
            chunk = batch.slice(start, QUERY_BATCH_SIZE)
            wanted, thresholds = (
                chunk[name].to_numpy() for name in ("wanted", "floor")
            )
            query_idx, item_idx, scores = index.best(
                _to_matrix(pa.table(chunk)), wanted, thresholds
            )
            yield pa.record_batch(
                {
                    "query": chunk["query"].take(query_idx),
                    "item": item_ids.take(item_idx),
                    "score": scores,
                }
            )


class _BucketIndex:
    """Search index that buckets similar items and orders buckets by descending maximum bonus."""

    def __init__(self, vectors: np.ndarray, bonuses: np.ndarray):
        self._vectors = vectors
        self._bonuses = bonuses
        self._buckets = []
        self._longest = np.linalg.norm(vectors, axis=1).max()
        buckets = _split_into_buckets(
            np.column_stack([vectors, bonuses]), np.arange(len(vectors))
        )
        for bucket in sorted(buckets, key=lambda own: -bonuses[own].max()):
            centroid = vectors[bucket].mean(axis=0)
            self._buckets.append(
                (
                    bucket,
                    centroid,
                    np.linalg.norm(vectors[bucket] - centroid, axis=1).max(),
                )
            )

    def best(
        self, query_vectors: np.ndarray, wanted: np.ndarray, thresholds: np.ndarray
    ) -> _Matches:
        norms = np.linalg.norm(query_vectors, axis=1)
        thresholds = thresholds.copy()
        matches, num_unranked = [_NO_MATCHES], 0
        for bucket, centroid, radius in self._buckets:
            bonuses = self._bonuses[bucket]
            upper_bounds = np.minimum(
                query_vectors @ centroid + norms * radius, norms * self._longest
            )
            active = np.flatnonzero(upper_bounds + bonuses.max() >= thresholds)
            scores = query_vectors[active] @ self._vectors[bucket].T + bonuses
            query_idx, item_idx = np.divmod(
                np.flatnonzero(scores >= thresholds[active, None]), len(bucket)
            )
            matches.append(
                (
                    active[query_idx],
                    bucket[item_idx],
                    scores[query_idx, item_idx].round(DECIMALS),
                )
            )
            num_unranked += len(query_idx)
            if num_unranked > wanted.sum():
                matches = [_select_top_k(matches, wanted)]
                num_unranked = 0
                query_idx, _, scores = matches[0]
                counts = np.bincount(query_idx, minlength=len(query_vectors))
                is_full = (counts == wanted) & (counts > 0)
                thresholds[is_full] = (
                    scores[counts.cumsum()[is_full] - 1] - 10.0**-DECIMALS
                )
        return _select_top_k(matches, wanted)


def _split_into_buckets(points: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """Recursively split the point indices `own` at the median of the highest-variance axis."""
    if len(own) <= BUCKET_SIZE:
        return [own]
    sorted_idx = own[np.argsort(points[own, points[own].var(axis=0).argmax()])]
    return [
        bucket
        for half in np.array_split(sorted_idx, 2)
        for bucket in _split_into_buckets(points, half)
    ]


def _select_top_k(matches: list[_Matches], wanted: np.ndarray) -> _Matches:
    """Return the top `wanted` matches per query, sorted by query and then by descending score."""
    query_idx, item_idx, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((item_idx, -scores, query_idx))
    sorted_queries = query_idx[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries)
        < wanted[sorted_queries]
    ]
    return query_idx[top_k], item_idx[top_k], scores[top_k]


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
