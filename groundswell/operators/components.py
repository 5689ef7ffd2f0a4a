"""Connected components.

Each iteration first contracts components locally within each partition, then applies the large-star
and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which
converge in few iterations even for long chains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.operators.combining import rebatch_by_size
from groundswell.operators.skew import skew_aware_join
from groundswell.storage import materialize, materialize_as_table, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no output row of their own.
    """
    edges = _contract_partitions(edges.toDF("node", "root"))
    while not _has_converged(edges):
        with scratch_tables():
            edges = _contract_partitions(
                _small_star(materialize_as_table(_large_star(edges)))
            )
    return edges


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a copy of `root` (each node's component minimum) after adding edges `(src, dst)`."""
    root = root.copy()
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct().mapInArrow(_contract_batches, edges.schema.toNullable())
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches):
        yield from _build_local_stars(chunk).to_batches()


def _build_local_stars(edges: pa.Table) -> pa.Table:
    """Rewrite edges so each node points directly to the minimum node of its local component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    root = union_components(np.arange(len(nodes)), src, dst)
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    is_unresolved = (F.bool_or("has_root") & (F.count("*") > 1)).alias("is_tangled")
    return endpoints.groupBy("node").agg(is_unresolved).filter("is_tangled").isEmpty()


def _with_min_root(edges: DataFrame, of: str, spread_by: str) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias(of)).agg(F.min("root").alias("least"))
    return skew_aware_join(edges, min_roots, [of], spread_by, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    with_min_root = _with_min_root(edges, of="root", spread_by="node")
    return with_min_root.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    with_min_root = _with_min_root(edges, of="node", spread_by="root")
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
