"""Compute exact set overlaps without enumerating every pair of sets that share an element.

The input is a materialized table of distinct (`set_id`, `element`) memberships.
`find_overlapping_pairs` uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008): a set that must share k elements with another can skip its k - 1 most
frequent ones during candidate generation. An element common to a large share of all sets therefore
generates no candidate pairs by itself.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.operators.skew import skew_aware_join, hash_salt, tiled_join
from groundswell.storage import materialize

# Elements with the same frequency are salted across this many ranks.
_TIE_RANKS = 64


def find_overlapping_pairs(
    memberships: DataFrame,
    least_shared: int = 1,
    least_jaccard: Fraction = Fraction(0),
    least_size: int = 1,
) -> DataFrame:
    """Return all pairs meeting the thresholds: `set_a` < `set_b`, `size_a`, `size_b`, `shared`."""

    def meets_thresholds(overlap: Column, union_size: Column) -> Column:
        is_similar = (
            overlap * least_jaccard.denominator >= union_size * least_jaccard.numerator
        )
        return (overlap >= least_shared) & is_similar

    def pair_meets_thresholds(overlap: Column) -> Column:
        return meets_thresholds(overlap, F.col("size_a") + F.col("size_b") - overlap)

    ranked = _with_element_rank(memberships)
    descending_window = Window.partitionBy("set_id").orderBy(F.desc("rank"))
    prefix_cutoffs = (
        ranked.groupBy("set_id", "rank")
        .count()
        .withColumn("from_here", F.sum("count").over(descending_window))
        .withColumn("size", F.sum("count").over(Window.partitionBy("set_id")))
        .filter(
            meets_thresholds(F.col("from_here"), F.col("size"))
            & (F.col("size") >= least_size)
        )
        .groupBy("set_id", "size")
        .agg(F.max("rank").alias("cutoff"), F.expr("min(from_here - count) AS ignored"))
    )
    shared_elements = ranked.filter("frequency > 1").drop("frequency")
    members = materialize(
        skew_aware_join(
            shared_elements, prefix_cutoffs, ["set_id"], spread_by="element"
        )
    )
    max_overlap = F.least(F.col("shared") + F.col("ignored"), "size_a", "size_b")
    candidates = materialize(
        _find_prefix_matches(members).filter(pair_meets_thresholds(max_overlap))
    )
    return _add_suffix_overlap(candidates, members).filter(
        pair_meets_thresholds(F.col("shared"))
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return each set's `neighbour_count`: the number of other sets that share an element with it.

    Identical sets are deduplicated, with the lowest `set_id` as their representative. Neighbours
    that share a set's most frequent element are counted from that element's frequency. Only its
    other elements are joined to find the remaining neighbours.
    """
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2))
    fingerprints = materialize(
        memberships.groupBy("set_id").agg(F.struct(*digests).alias("kind"))
    )
    representatives = materialize(
        fingerprints.groupBy("kind").agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    members = materialize(
        skew_aware_join(
            memberships, representatives.drop("kind"), ["set_id"], "element"
        )
    )
    frequencies = members.groupBy("element").agg(F.sum("copies").alias("frequency"))
    top_elements = (
        skew_aware_join(members, frequencies, ["element"], spread_by="set_id")
        .groupBy("set_id")
        .agg(F.expr("max(struct(frequency, element)) AS most"))
        .selectExpr("set_id", "most.element AS main", "most.frequency - 1 AS count")
    )
    with_top_element = skew_aware_join(
        members.drop("copies"),
        top_elements.drop("count"),
        ["set_id"],
        spread_by="element",
    )
    neighbours = members.withColumnRenamed("set_id", "neighbour")
    remaining_neighbours = (
        tiled_join(
            with_top_element.filter("element != main"),
            neighbours,
            "element",
            "set_id",
            "neighbour",
        )
        .selectExpr("set_id", "neighbour", "copies", "main AS element")
        .distinct()
        .join(neighbours, ["neighbour", "element"], "left_anti")
    )
    partial_counts = top_elements.drop("main").union(
        remaining_neighbours.select("set_id", "copies")
    )
    counts = partial_counts.groupBy("set_id").agg(
        F.sum("count").alias("neighbour_count")
    )
    return skew_aware_join(
        fingerprints,
        representatives.join(counts, "set_id").drop("set_id"),
        ["kind"],
        "set_id",
    ).select("set_id", "neighbour_count")


def _with_element_rank(memberships: DataFrame) -> DataFrame:
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("frequency"))
    with_frequency = skew_aware_join(
        memberships, frequencies, ["element"], spread_by="set_id"
    )
    rank = F.col("frequency") * _TIE_RANKS + hash_salt("element", _TIE_RANKS)
    return with_frequency.withColumn("rank", rank)


def _find_prefix_matches(members: DataFrame) -> DataFrame:
    """Return candidate pairs with their prefix overlap as `shared`.

    The overlap is counted up to the lower of the two cutoffs, whose set is recorded as `earlier`.
    """
    prefixes = members.filter("rank <= cutoff")

    def build_join_side(side: str) -> DataFrame:
        fields = (
            f"{field} AS {field}_{side}" for field in ("size", "cutoff", "ignored")
        )
        return prefixes.selectExpr("element", f"set_id AS set_{side}", *fields)

    return (
        tiled_join(
            build_join_side("a"), build_join_side("b"), "element", "set_a", "set_b"
        )
        .filter("set_a < set_b")
        .groupBy(
            "set_a",
            "set_b",
            "size_a",
            "size_b",
            F.expr("if(cutoff_a <= cutoff_b, set_a, set_b) AS earlier"),
            F.expr("if(cutoff_a <= cutoff_b, ignored_a, ignored_b) AS ignored"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _add_suffix_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Increment `shared` for each suffix element of the `earlier` set found in the other set."""
    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    suffixes = members.filter("rank > cutoff").selectExpr(
        "set_id AS earlier", "element"
    )
    probes = candidates.withColumn(
        "set_id", F.expr("if(earlier = set_a, set_b, set_a)")
    )
    suffix_matches = tiled_join(probes, suffixes, "earlier", "set_id", "element").join(
        members.select("set_id", "element"), ["set_id", "element"], "left_semi"
    )
    partial_counts = candidates.select(*pair_cols, "shared").union(
        suffix_matches.selectExpr(*pair_cols, "1L")
    )
    return partial_counts.groupBy(*pair_cols).agg(F.sum("shared").alias("shared"))
