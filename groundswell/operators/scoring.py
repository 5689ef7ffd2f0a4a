"""Batch trend scoring: computes the same rows as the scoring stream in a single pass.

Answers are first aggregated to one row per event and batch, with partial aggregation before the
shuffle. Downstream window operations therefore see one row per batch, even for a hot event.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule, is_finite
from groundswell.functions.records import arrival_order, explode_topics, is_scorable
from groundswell.functions.times import arrival_slot
from groundswell.operators.ranking import score_ordering, top
from groundswell.operators.recurrence import with_recurrences


def batch_aggregates() -> list[Column]:
    """Return the aggregate expressions that scoring requires for each key and batch."""
    return [F.count("*").alias("yes_rows"), F.max("mtime").alias("last_mtime")]


def roll_up(
    answers: DataFrame, *first_value_cols: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Compute `batch_aggregates` over the scorable answers for each event and batch.

    Values for `first_value_cols` come from the earliest arrival in each group.
    """
    first_values = [
        F.min_by(name, arrival_order()).alias(name) for name in first_value_cols
    ]
    return (
        answers.filter(is_scorable())
        .groupBy("event_id", arrival_slot(rule.batch_ms).alias("batch_no"))
        .agg(*batch_aggregates(), *first_values)
    )


def event_history_window() -> WindowSpec:
    """Return a window partitioned by event and ordered by batch, oldest first."""
    return Window.partitionBy("event_id").orderBy("batch_no")


def gap(rule: ScoreRule) -> Column:
    """Return the decay periods elapsed since an event's previous batch, or null for its first."""
    if rule.clamp:
        earlier_batches = event_history_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        previous_max_mtime = F.max("last_mtime").over(earlier_batches)
        return rule.gap(
            previous_max_mtime, F.greatest(previous_max_mtime, "last_mtime")
        )
    return rule.gap(
        F.lag("last_mtime").over(event_history_window()), F.col("last_mtime")
    )


def score_terms(rule: ScoreRule) -> tuple[Column, Column]:
    """Return the decay factor and score increment for each batch of a rollup."""
    return rule.factor(gap(rule)), rule.weight * F.col("yes_rows")


def is_last_batch() -> Column:
    return F.lead("batch_no").over(event_history_window()).isNull()


def compute_score_history(
    rollup: DataFrame, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Add `score`, `yes_count` and `is_last` per batch, with `last_mtime` as the as-of time.

    To resume from earlier scores, prepend a row with a `saved_score` to the event's batches.
    """
    factor, increment = score_terms(rule)
    if "saved_score" in rollup.columns:
        increment = F.coalesce("saved_score", increment)
    extra_cols = {
        "yes_count": F.sum("yes_rows").over(event_history_window()),
        "is_last": is_last_batch(),
    }
    if rule.clamp:
        extra_cols["last_mtime"] = F.max("last_mtime").over(event_history_window())
    return with_recurrences(
        rollup, ["event_id"], "batch_no", {"score": (factor, increment)}, extra_cols
    )


def compute_latest_scores(
    answers: DataFrame, *first_value_cols: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Return each event's latest score history row, with `first_value_cols` from that batch."""
    rollup = roll_up(answers, *first_value_cols, rule=rule)
    if first_value_cols:
        # Null out these columns in earlier batches to avoid carrying them through the recurrence.
        rollup = rollup.withColumns(
            {c: F.when(is_last_batch(), F.col(c)) for c in first_value_cols}
        )
    return compute_score_history(rollup, rule).filter("is_last")


def max_scorable_mtime(answers: DataFrame) -> Column:
    """Return the maximum scorable `mtime` as a scalar subquery, for use as the current time."""
    return answers.filter(is_scorable()).agg(F.max("mtime")).scalar()


def with_heat(
    scores: DataFrame, now: Column, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Add `heat`, the score decayed to `now`, and drop rows where it overflows.

    Each event's score has its own as-of time, so only `heat` is comparable across events.
    """
    periods = F.greatest(rule.gap(F.col("last_mtime"), now), F.lit(0))
    decayed_scores = scores.withColumn("heat", F.col("score") * rule.factor(periods))
    return decayed_scores.filter(is_finite(F.col("heat")))


def rank_top_topics(events: DataFrame, partition_col: str, top_n: int) -> DataFrame:
    """Return the `top_n` topics by total event `heat` for each value of `partition_col`."""
    topic_scores = (
        events.select(partition_col, "heat", explode_topics())
        .groupBy(partition_col, "topic")
        .agg(F.sum("heat").alias("topic_score"), F.count("*").alias("event_count"))
    )
    return top(
        topic_scores, top_n, [partition_col], score_ordering("topic_score", "topic")
    )
