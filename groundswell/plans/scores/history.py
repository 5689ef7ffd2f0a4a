"""Batch jobs that compute scores from the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import all_not_null, is_scorable, is_yes, join_names
from groundswell.functions.times import MINUTE_MS, arrival_slot, floor_div
from groundswell.operators.answers import find_unscorable_answers
from groundswell.operators.recurrence import with_recurrences
from groundswell.operators.scoring import (
    event_history_window,
    gap,
    roll_up,
    compute_score_history,
)
from groundswell.sinks.score_table import ScoreTable
from groundswell.sinks.tables import VersionedTable, resolve_output_folder
from groundswell.sources.tables import load_answers, load_table


def event_batch_rollup(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate yes answers to one row per event and batch, with its gap and decay factor.

    These are the inputs to each score update and can be used to explain a score. `gap` and `decay`
    are null in an event's first batch.
    """
    rollup = _roll_up_with_topics(load_answers(spark, data_dir), rule)
    return rollup.withColumn("gap", gap(rule)).withColumn(
        "decay", rule.factor(F.col("gap"))
    )


def trend_scores_backfill(
    spark: SparkSession,
    data_dir: str,
    rule: ScoreRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Backfill the full score history with the rows that the streaming job would have emitted.

    Returns one row per event and batch. A rerun overwrites the history. Yes answers with no mtime
    or event id are written to a separate quarantine table.
    """
    output = resolve_output_folder(spark, output, "backfill")
    answers = load_answers(spark, data_dir)
    VersionedTable(spark, f"{output}/quarantine").replace(
        find_unscorable_answers(answers)
    )
    history = compute_score_history(_roll_up_with_topics(answers, rule), rule).select(
        "event_id", "batch_no", "topics", "score", "last_mtime", "yes_count"
    )
    return VersionedTable(spark, f"{output}/history").replace(history)


def trend_table_upsert(
    spark: SparkSession,
    data_dir: str,
    rule: ScoreRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the archive into a table of current scores seeded from `saved_scores`.

    A rerun with the same `output` merges only unprocessed answers, regardless of their arrival
    time.
    """
    table = ScoreTable(spark, resolve_output_folder(spark, output, "score-table"), rule)
    table.create(load_table(spark, data_dir, "saved_scores"))
    table.catch_up(load_answers(spark, data_dir))
    topics = join_names("event_topics").alias("topics")
    return table.read().select(
        "event_id", topics, "score", "last_mtime", "yes_count", "outcome"
    )


def weighted_mean_rate(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each event's exponentially weighted moving average of yes answers per batch.

    Unlike the trend score, this is normalised. Empty batches count as zeros but need no rows,
    because the weights sum as a geometric series.
    """
    batch_no = F.col("batch_no")
    rollup = (
        load_answers(spark, data_dir)
        .filter(is_yes() & all_not_null("event_id"))
        .groupBy("event_id", arrival_slot(rule.batch_ms).alias("batch_no"))
        .agg(F.count("*").alias("yes_rows"))
    )
    batch_count = batch_no - F.min(batch_no).over(event_history_window()) + 1.0
    weight_sum = (
        (1 - rule.factor(batch_count)) / rule.decay if rule.decay else batch_count
    )
    terms = rule.factor(batch_no - F.lag(batch_no).over(event_history_window())), F.col(
        "yes_rows"
    )
    weighted_sums = with_recurrences(
        rollup,
        ["event_id"],
        "batch_no",
        {"weighted_rows": terms},
        {"weight_sum": weight_sum},
    )
    mean_rate = F.col("weighted_rows") / F.col("weight_sum")
    return weighted_sums.withColumn("mean_rate", mean_rate).drop("weighted_rows")


def event_time_scores(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each event's score per minute of event time (`mtime`), with continuous decay.

    Returns one row per event and minute with a yes answer, scored at the end of the minute. Batch
    boundaries and late arrivals have no effect, making this the baseline for the streaming score.
    """
    minute_end = F.col("minute_end")
    next_minute = F.try_multiply(
        floor_div(F.col("mtime"), MINUTE_MS) + 1, F.lit(MINUTE_MS)
    )
    minute_totals = (
        load_answers(spark, data_dir)
        .filter(is_scorable())
        .withColumn("minute_end", next_minute)
        .filter(all_not_null("minute_end"))
        .groupBy("event_id", "minute_end")
        .agg(
            F.count("*").alias("yes_rows"),
            F.sum(rule.answer_heat(F.col("mtime"), minute_end)).alias("heat"),
        )
    )
    event_window = Window.partitionBy("event_id").orderBy("minute_end")
    decay_factor = rule.factor(
        rule.periods(F.lag(minute_end).over(event_window), minute_end)
    )
    scored = with_recurrences(
        minute_totals,
        ["event_id"],
        "minute_end",
        {"score": (decay_factor, F.col("heat"))},
        {"yes_count": F.sum("yes_rows").over(event_window)},
    )
    return scored.select("event_id", "minute_end", "yes_rows", "score", "yes_count")


def _roll_up_with_topics(answers: DataFrame, rule: ScoreRule) -> DataFrame:
    rollup = roll_up(answers, "topic_names", rule=rule)
    return rollup.withColumn("topics", join_names("topic_names")).drop("topic_names")
