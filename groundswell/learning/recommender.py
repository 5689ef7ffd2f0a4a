"""Recommend groups to members.

Implicit ALS (Hu, Koren and Volinsky, 2008) learns latent factors for every member and group from
all memberships. Affinity is the weighted cosine similarity of the member and group factors, plus
the log of the group's member count. The top-k search is exact (see `neighbours`).
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes
from groundswell.learning.neighbours import find_candidate_pairs, dot
from groundswell.operators.ranking import top, with_global_rank
from groundswell.operators.skew import skew_aware_join
from groundswell.session import estimate_task_count
from groundswell.storage import materialize

ALS_PARAMS = {"rank": 16, "maxIter": 6, "regParam": 1.0, "alpha": 5.0, "seed": 0}
COSINE_WEIGHT = 5.0


def recommend(answers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` unjoined groups by `affinity` for each member with a yes answer."""
    answers = answers.filter(is_yes() & all_not_null("member_id", "group_id"))
    memberships = materialize(answers.select("member_id", "group_id").distinct())
    if memberships.isEmpty():
        return memberships.selectExpr(
            "member_id", "1 AS place", "group_id", "0D AS affinity"
        )
    members, groups = _fit_latent_factors(memberships)
    queries = members.selectExpr(
        "member_id AS query", "vector", f"count + {k} AS wanted"
    )
    candidates = find_candidate_pairs(
        queries, groups.selectExpr("group_id AS item", "vector", "ln(count) AS bonus")
    )
    affinities = (
        candidates.toDF("member_id", "group_id", "affinity")
        .withColumn("affinity", F.round("affinity", 6))
        .join(memberships, ["member_id", "group_id"], "left_anti")
    )
    return top(affinities, k, ["member_id"], [F.desc("affinity"), "group_id"])


def _fit_latent_factors(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return members and groups with membership `count`, rank by count (`place`) and `vector`.

    ALS requires 32-bit integer ids, so the ranks serve as surrogate keys.
    """
    members, groups = (
        materialize(
            with_global_rank(memberships.groupBy(id_col).count(), "count", id_col)
        )
        for id_col in ("member_id", "group_id")
    )
    pairs = skew_aware_join(
        memberships,
        members.selectExpr("member_id", "place AS user"),
        ["member_id"],
        "group_id",
    )
    pairs = skew_aware_join(
        pairs, groups.selectExpr("group_id", "place AS item"), ["group_id"], "member_id"
    )
    num_blocks = estimate_task_count(memberships.sparkSession, memberships.count())
    als = ALS(implicitPrefs=True, **ALS_PARAMS).setNumBlocks(num_blocks)
    model = als.fit(pairs.withColumn("rating", F.lit(1.0)))

    def join_scaled_factors(
        df: DataFrame, factors: DataFrame, target_norm: float
    ) -> DataFrame:
        factors = factors.selectExpr(
            "id AS place", "CAST(features AS array<double>) AS vector"
        )
        with_norm = factors.withColumn("norm", F.sqrt(dot("vector", "vector")))
        vector = F.transform(
            "vector", lambda x: F.zeroifnull(F.try_divide(x * target_norm, "norm"))
        )
        return materialize(
            df.join(with_norm.select("place", vector.alias("vector")), "place")
        )

    return join_scaled_factors(
        members, model.userFactors, COSINE_WEIGHT
    ), join_scaled_factors(groups, model.itemFactors, 1.0)
