"""Heavy-hitter topics of an unbounded stream, estimated from a fixed-size summary.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
With `counters` counters, a count is never overestimated, and is underestimated by at most
1 / (counters + 1) of all mentions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.records import explode_topics, all_not_null, is_yes
from groundswell.sinks.tables import UpsertTable
from groundswell.streaming.job import StreamJob

MAX_COUNTERS = 2000


def summary_table(
    spark: SparkSession, folder: str, counters: int = MAX_COUNTERS
) -> UpsertTable:
    """Return the output table of `summarise_topics`."""
    return UpsertTable(
        spark,
        folder,
        partial(_merge_and_prune_counters, counters=counters),
        most_parts=1,
    )


def summarise_topics(
    answers: DataFrame, output: str, job: StreamJob, counters: int = MAX_COUNTERS
) -> UpsertTable:
    """Maintain a summary table of `topic` and `mentions`; the null topic holds the exact total."""
    summary = summary_table(job.spark, output, counters)
    mentions = (
        answers.filter(is_yes())
        .select(explode_topics())
        .selectExpr("explode(array(topic, NULL)) AS topic", "1L AS mentions")
    )

    def upsert_summary(rows: DataFrame, trigger_no: int) -> None:
        summary.upsert(trigger_no, _merge_and_prune_counters(rows, counters))

    job.for_each_trigger("summary", mentions, upsert_summary)
    return summary


def frequent_topics(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the topics guaranteed to account for at least `min_share` of all mentions."""
    total = summary.filter(~all_not_null("topic")).select("mentions").scalar()
    return (
        summary.filter(all_not_null("topic"))
        .select(
            "topic",
            F.col("mentions").alias("row_estimate"),
            total.alias("total_mentions"),
        )
        .filter(F.col("row_estimate") >= min_share * F.col("total_mentions"))
    )


def _merge_and_prune_counters(rows: DataFrame, counters: int) -> DataFrame:
    """Sum mentions per topic, keep the top `counters`, and subtract the largest pruned count."""
    sort_order = [F.desc("mentions"), F.asc_nulls_first("topic")]
    first_pruned_rank = counters + 2
    counts = rows.groupBy("topic").agg(F.sum("mentions").alias("mentions"))
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.when(
        all_not_null("topic"),
        F.nth_value("mentions", first_pruned_rank).over(global_window),
    )
    return (
        counts.orderBy(*sort_order)
        .limit(first_pruned_rank)
        .withColumn("mentions", F.col("mentions") - F.coalesce(decrement, F.lit(0)))
        .filter("mentions > 0")
    )
