"""Identity resolution: link member accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.operators.components import connected_components
from groundswell.operators.skew import skew_aware_join
from groundswell.schema import SERVICES
from groundswell.storage import materialize

_ACCOUNT_KEYS = ["service", "identifier"]


def resolve_person_ids(answers: DataFrame) -> DataFrame:
    """Map each `member_id` to a `person_id`: the lowest member ID reachable via shared identifiers."""
    members = answers.filter(all_not_null("member_id"))
    unpivoted = members.unpivot("member_id", list(SERVICES), *_ACCOUNT_KEYS)
    member_accounts = materialize(unpivoted.filter("trim(identifier) != ''").distinct())
    # Linking each member to the account's lowest member ID gives the same components as all pairs.
    account_stats = member_accounts.groupBy(*_ACCOUNT_KEYS).agg(
        F.min("member_id").alias("least"), F.count("*").alias("claimants")
    )
    edges = skew_aware_join(
        member_accounts,
        account_stats.filter("claimants > 1"),
        _ACCOUNT_KEYS,
        spread_by="member_id",
    )
    components = connected_components(edges.select("member_id", "least")).toDF(
        "member_id", "root"
    )
    return (
        members.select("member_id")
        .distinct()
        .join(components, "member_id", "left")
        .selectExpr("member_id", "coalesce(root, member_id) AS person_id")
    )
