"""Jobs that measure topic co-occurrence and detect variants of the same topic."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import explode_topics, is_yes
from groundswell.operators.answers import topic_listings
from groundswell.operators.components import connected_components
from groundswell.operators.overlap import count_neighbours, find_overlapping_pairs
from groundswell.operators.propagation import compute_co_membership_pagerank
from groundswell.operators.skew import skew_aware_join, with_group_size
from groundswell.sources.tables import load_answers
from groundswell.storage import materialize


def topic_pair_affinity(
    spark: SparkSession, data_dir: str, least_events: int = 3
) -> DataFrame:
    """Compute lift for topic pairs that co-occur on events with a yes RSVP.

    Lift is the ratio of observed co-occurrences to those expected under independence. Returns one
    row per pair sharing at least `least_events` events.
    """
    listings_df = _get_topic_memberships(
        load_answers(spark, data_dir).filter(is_yes()), "event_id"
    )
    event_count = listings_df.agg(F.count_distinct("element")).scalar()
    lift = F.col("shared") / F.col("size_a") * event_count / F.col("size_b")
    pairs_df = find_overlapping_pairs(listings_df, least_shared=least_events)
    return pairs_df.select("set_a", "set_b", "shared", "size_a", "size_b", lift).toDF(
        "topic_a", "topic_b", "both_events", "a_events", "b_events", "lift"
    )


def topic_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Run PageRank on topic co-occurrence within groups to separate broad topics from niche ones.

    Returns one row per topic, with its number of co-occurring topics. Centralities sum to 1.
    """
    listings_df = _get_topic_memberships(load_answers(spark, data_dir), "group_id")
    ranks_df = compute_co_membership_pagerank(
        listings_df.toDF("node", "hub"), iterations
    ).toDF("topic", "centrality")
    return (
        count_neighbours(listings_df)
        .withColumnRenamed("set_id", "topic")
        .join(ranks_df, "topic")
    )


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related topics into families so that a leaderboard can show each trend once.

    Topics are linked if they share at least two groups with a Jaccard similarity of at least 0.1.
    Each connected component is a family, named after its lexicographically smallest topic. Returns
    one row per topic.
    """
    listings_df = _get_topic_memberships(load_answers(spark, data_dir), "group_id")
    edges_df = find_overlapping_pairs(
        listings_df, least_shared=2, least_jaccard=Fraction(1, 10)
    )
    components_df = connected_components(edges_df.select("set_a", "set_b")).toDF(
        "topic", "root"
    )
    topics_df = (
        listings_df.groupBy(F.col("set_id").alias("topic"))
        .agg(F.count("*").alias("group_count"))
        .join(components_df, "topic", "left")
        .selectExpr("topic", "group_count", "coalesce(root, topic) AS family")
    )
    return with_group_size(topics_df, "family", "family_size", spread_by="topic")


def topic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that differ only in case or whitespace, which splits their trend counts.

    Each row includes `usual_spelling`, the variant with the most yes RSVPs, and the total across
    all variants.
    """
    normalized_topic = F.lower(F.trim(F.regexp_replace("topic", r"[ \t\r\n]+", " ")))
    topics_df = materialize(
        load_answers(spark, data_dir)
        .filter(is_yes())
        .select(explode_topics())
        .groupBy("topic")
        .agg(F.count("*").alias("yes_rows"), normalized_topic.alias("plain_form"))
    )
    spellings_df = topics_df.groupBy("plain_form").agg(
        F.min_by("topic", F.struct(-F.col("yes_rows"), "topic")).alias(
            "usual_spelling"
        ),
        F.count("*").alias("spelling_count"),
        F.sum("yes_rows").alias("total_mentions"),
    )
    variants_df = skew_aware_join(
        topics_df, spellings_df.filter("spelling_count > 1"), ["plain_form"], "topic"
    )
    return variants_df.drop("plain_form")


def _get_topic_memberships(rsvps_df: DataFrame, entity_col: str) -> DataFrame:
    """Pair each topic (`set_id`) with every event or group (`element`) that has ever listed it."""
    return materialize(topic_listings(rsvps_df, entity_col).toDF("set_id", "element"))
