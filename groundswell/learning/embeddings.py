"""Topic embeddings in which topics that share groups and members are close together.

Vectors are initialised randomly. Each pass averages them along the path topic - group - member -
group - topic, so a topic's embedding is a random projection of its random-walk distribution (Chen
et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). Averages
use partial aggregation, so popular topics and active members do not cause skew, and no topic pairs
are generated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes
from groundswell.learning.neighbours import find_candidate_pairs
from groundswell.operators.answers import topic_listings
from groundswell.operators.propagation import PartitionedEdges
from groundswell.operators.ranking import top
from groundswell.session import fixed_partitioning
from groundswell.storage import materialize

DIMENSIONS = 32
PASSES = 2


def embed_topics(
    answers: DataFrame, dimensions: int = DIMENSIONS, passes: int = PASSES
) -> DataFrame:
    """Return a unit-length `embedding` for each `topic` listed by a group."""
    answers = answers.filter(all_not_null("group_id"))
    listings = materialize(topic_listings(answers, "group_id"))
    visits = materialize(_build_group_visits(answers, listings))
    axes = [f"axis_{i}" for i in range(dimensions)]
    mean_exprs = [F.expr(f"sum({axis}) / count(*) AS {axis}") for axis in axes]
    init_exprs = (f"xxhash64(topic, '{axis}') / pow(2, 63) AS {axis}" for axis in axes)
    vectors = (
        listings.select("topic").distinct().selectExpr("topic AS node", *init_exprs)
    )
    with fixed_partitioning(
        answers.sparkSession, max(listings.count(), visits.count())
    ):
        hops = [
            PartitionedEdges(listings.toDF("node", "target")),
            PartitionedEdges(visits.toDF("node", "target")),
            PartitionedEdges(visits.toDF("target", "node")),
            PartitionedEdges(listings.toDF("target", "node")),
        ]
        for _ in range(passes):
            for edges in hops:
                vectors = edges.carry(vectors).groupBy("node").agg(*mean_exprs)
            vectors = materialize(vectors)
    return _center_and_normalize(vectors, axes)


def find_nearest_topics(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` `related` topics for each `topic`, by cosine similarity."""
    # Request one extra neighbour, because each topic also matches itself.
    queries = embeddings.selectExpr(
        "topic AS query", "embedding AS vector", f"{k + 1} AS wanted"
    )
    items = embeddings.selectExpr("topic AS item", "embedding AS vector", "0D AS bonus")
    pairs = find_candidate_pairs(queries, items).toDF("topic", "related", "cosine")
    return top(
        pairs.filter("topic != related"), k, ["topic"], [F.desc("cosine"), "related"]
    )


def _build_group_visits(answers: DataFrame, listings: DataFrame) -> DataFrame:
    """Build group-visitor edges, with self-loops so walks continue at groups without members."""
    members = answers.filter(is_yes() & all_not_null("member_id")).select(
        "group_id", "member_id"
    )
    self_loops = listings.selectExpr("group_id", "group_id AS host")
    visits = members.unionByName(self_loops, allowMissingColumns=True).distinct()
    return visits.selectExpr(
        "group_id", "xxhash64(member_id, host IS NULL, host) AS visitor"
    )


def _center_and_normalize(vectors: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Subtract the mean vector, then scale each vector to unit L2 norm."""
    means = vectors.agg(*(F.avg(axis).alias(axis) for axis in axes)).fillna(0).first()
    centred = F.array(*(F.col(axis) - means[axis] for axis in axes))
    norm = F.expr("sqrt(aggregate(centred, 0D, (total, x) -> total + x * x))")
    unit_vector_sql = "transform(centred, x -> nvl(try_divide(x, length), 0D))"
    return (
        vectors.select("node", centred.alias("centred"))
        .withColumn("length", norm)
        .selectExpr("node AS topic", f"{unit_vector_sql} AS embedding")
    )
