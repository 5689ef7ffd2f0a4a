"""Group similarity, community detection and recommendations based on shared members."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes
from groundswell.functions.times import MINUTE_MS
from groundswell.learning.recommender import recommend
from groundswell.operators.overlap import find_overlapping_pairs
from groundswell.operators.propagation import propagate_labels
from groundswell.operators.skew import with_group_size
from groundswell.sources.tables import load_answers
from groundswell.storage import materialize


def similar_groups_approx(
    spark: SparkSession, data_dir: str, least_percent: int = 25, least_members: int = 5
) -> DataFrame:
    """Find group pairs whose member sets have a Jaccard similarity of at least `least_percent`%.

    An approximation would suffice, but prefix filtering gives exact results just as cheaply.
    """
    pairs = find_overlapping_pairs(
        _load_group_memberships(spark, data_dir).toDF("set_id", "element"),
        least_jaccard=Fraction(least_percent, 100),
        least_size=least_members,
    )
    return pairs.selectExpr(
        "set_a AS group_a",
        "set_b AS group_b",
        "size_a AS a_members",
        "size_b AS b_members",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def group_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities using label propagation on the bipartite group-member graph.

    Each community is an audience segment that could have its own leaderboard. Returns one row per
    group, where `community_id` is the ID of the group whose label the community adopted.
    """
    memberships = _load_group_memberships(spark, data_dir)
    labels = propagate_labels(memberships.toDF("hub", "node"), iterations)
    communities = with_group_size(
        labels.toDF("group_id", "community_id"),
        "community_id",
        "community_size",
        "group_id",
    )
    member_counts = memberships.groupBy("group_id").agg(
        F.count("*").alias("member_count")
    )
    return member_counts.join(communities, "group_id")


def recommend_groups(
    spark: SparkSession, data_dir: str, size: int = 5, held_out_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Recommend new groups to each member, training on all but the last `held_out_ms` of data.

    Returns one row per member and rank (`place`). The holdout set is reserved for evaluation.
    """
    answers = load_answers(spark, data_dir)
    max_arrival_us = answers.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(max_arrival_us - held_out_ms * 1000))
    return recommend(answers.filter(F.col("arrived_at") < cutoff), size)


def _load_group_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct (group, member) pairs that have at least one 'yes' answer."""
    answers = load_answers(spark, data_dir).filter(
        is_yes() & all_not_null("group_id", "member_id")
    )
    return materialize(answers.select("group_id", "member_id").distinct())
