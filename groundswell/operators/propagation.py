"""Iterative message passing over graph edges: PageRank and label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.operators.skew import HotKeys, skew_aware_join, with_group_size
from groundswell.session import fixed_partitioning
from groundswell.storage import materialize

ITERATIONS_PER_CHECKPOINT = 5


class PartitionedEdges:
    """Edges from `node` to `target`, partitioned by source node, with hot nodes salted.

    When built and used under `fixed_partitioning`, the edges are shuffled once. After that, only
    the node values are shuffled.
    """

    def __init__(self, edges: DataFrame):
        self._hot = HotKeys(edges, ["node"])
        salted = self._hot.spread(edges, by="target")
        self._links = materialize(salted.repartition(*self._hot.join_keys))

    def carry(self, node_values: DataFrame) -> DataFrame:
        """Send each node's row along its outgoing edges. In the result, `node` is the target."""
        join_keys = self._hot.join_keys
        messages = self._links.join(
            self._hot.copy(node_values).hint("shuffle_hash"), join_keys
        )
        return messages.drop(*join_keys).withColumnRenamed("target", "node")


def compute_co_membership_pagerank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s PageRank as `rank`, weighting edges by the number of shared `hub`s.

    Node-to-node edges are never enumerated. Each node contributes to its hubs and receives their
    totals minus its own contributions, so an iteration is linear in the number of memberships
    regardless of hub size.
    """
    with_hub_size = with_group_size(memberships, "hub", "hub_size", spread_by="node")
    nodes = materialize(
        with_hub_size.groupBy("node").agg(
            F.sum(F.col("hub_size") - 1).alias("strength"),
            F.count_if(F.col("hub_size") > 1).alias("hubs"),
        )
    )
    counts = nodes.selectExpr(
        "count(*)", "count_if(hubs = 0)", "coalesce(sum(hubs), 0)"
    ).first()
    node_count, isolated_count, edge_count = counts
    connected_nodes = nodes.filter("hubs > 0")
    hub_weights = materialize(
        _build_hub_weights(with_hub_size.filter("hub_size > 1"), connected_nodes)
    )

    uniform_rank = 1 / max(node_count, 1)
    # Isolated nodes all have the same rank, which is also the baseline that every node receives.
    base_rank = uniform_rank
    ranks = connected_nodes.select("node", F.lit(base_rank).alias("rank"))
    with fixed_partitioning(memberships.sparkSession, edge_count):
        to_hubs = PartitionedEdges(
            hub_weights.selectExpr("node", "hub AS target", "pays")
        )
        to_nodes = PartitionedEdges(
            hub_weights.selectExpr("hub AS node", "node AS target", "draws")
        )
        for iteration in range(1, iterations + 1):
            base_rank = uniform_rank * (
                1 - damping + damping * isolated_count * base_rank
            )
            hub_totals = (
                to_hubs.carry(ranks)
                .groupBy("node")
                .agg(F.expr("sum(rank * pays) AS total"))
            )
            rank = base_rank + damping * F.expr("sum(total * draws)")
            ranks = to_nodes.carry(hub_totals).groupBy("node").agg(rank.alias("rank"))
            if _is_checkpoint_due(iteration, iterations):
                ranks = materialize(ranks)
    return ranks.union(nodes.filter("hubs = 0").select("node", F.lit(base_rank)))


def propagate_labels(memberships: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each `hub`'s `label` by bipartite label propagation.

    Hubs start with their own ID. Nodes and hubs then alternately adopt the most frequent label
    among their neighbours, with ties going to the highest label.
    """
    labels = memberships.selectExpr("hub AS node", "hub AS label").distinct()
    with fixed_partitioning(memberships.sparkSession, memberships.count()):
        to_nodes = PartitionedEdges(
            memberships.selectExpr("hub AS node", "node AS target")
        )
        to_hubs = PartitionedEdges(memberships.selectExpr("node", "hub AS target"))
        for iteration in range(1, iterations + 1):
            labels = _most_frequent_label(
                to_hubs.carry(_most_frequent_label(to_nodes.carry(labels)))
            )
            if _is_checkpoint_due(iteration, iterations):
                labels = materialize(labels)
    return labels.withColumnRenamed("node", "hub")


def _build_hub_weights(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the node-to-hub weight (`pays`) and hub-to-node weight (`draws`) of each membership.

    Each node also gets a virtual hub with a negative weight, which cancels its own contributions.
    """
    shared_hubs = skew_aware_join(
        memberships, nodes.drop("hubs"), ["node"], spread_by="hub"
    )
    virtual_hubs = nodes.selectExpr(
        "node", "strength", "node AS owner", "-hubs AS draws"
    )
    return shared_hubs.unionByName(virtual_hubs, allowMissingColumns=True).selectExpr(
        "node",
        "struct(hub, owner) AS hub",
        "1 / strength AS pays",
        "nvl(draws, 1) AS draws",
    )


def _is_checkpoint_due(iteration: int, iterations: int) -> bool:
    return iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations


def _most_frequent_label(labels: DataFrame) -> DataFrame:
    label_counts = labels.groupBy("node", "label").count()
    return label_counts.groupBy("node").agg(
        F.expr("max(struct(count, label)).label AS label")
    )
