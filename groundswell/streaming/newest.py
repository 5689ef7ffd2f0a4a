"""Convert a stream of versions into a changelog of the latest version per key.

Versions are stored by key in streaming aggregation state, so the cost of a trigger scales with the
keys it updates, and no state passes through Python. Each task pre-aggregates its rows before the
shuffle, so a key's state grows with the number of triggers and tasks it appears in, not its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.operators.combining import pre_aggregate


def latest_version_changelog(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key's new latest version with `sign` 1, and retract the previous one with -1.

    All non-key columns must be non-null integers; the row that compares greater is the newer
    version. Duplicate and stale versions emit nothing, so after every trigger the cumulative sum of
    `sign` times any column equals that column's sum over the latest versions. Write the stream in
    update mode.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    # Bitwise NOT reverses the sort order, so the first row per key is its latest version.
    inverted_columns = [
        F.bitwise_not(F.col(name).cast("long")).alias(name) for name in value_columns
    ]
    # The timestamp is constant within a micro-batch and is preserved on replay after a crash.
    trigger_us = F.unix_micros(F.current_timestamp())
    candidate = F.struct(
        trigger_us.alias("trigger"), F.struct(*inverted_columns).alias("version")
    )

    def get_latest_version(in_current_trigger: bool) -> Column:
        candidates = F.filter(
            "offers", lambda x: (x["trigger"] == trigger_us) == in_current_trigger
        )
        return F.array_max(candidates["version"])

    old, new = F.col("old"), F.col("new")
    signed_changes = F.array(
        new.withField("sign", F.lit(1)), old.withField("sign", F.lit(-1))
    )
    return (
        pre_aggregate(
            versions.select(*keys, *inverted_columns), keys, value_columns, {}
        )
        .withColumn("offer", candidate)
        .groupBy(*keys)
        .agg(F.collect_list("offer").alias("offers"))
        .select(
            *keys,
            get_latest_version(False).alias("old"),
            get_latest_version(True).alias("new")
        )
        .select(
            *keys,
            F.inline(
                F.when(old.isNull() | (new > old), F.array_compact(signed_changes))
            )
        )
    )
