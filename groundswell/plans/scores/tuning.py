"""Analyses for tuning the scoring parameters. Each job covers all its settings in one read."""

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import (
    DEFAULT_RULE,
    ScoreRule,
    is_finite,
    round_for_ranking,
)
from groundswell.functions.records import explode_topics, is_scorable, is_yes
from groundswell.functions.times import MINUTE_MS, arrival_slot, floor_div, slot_start
from groundswell.operators.ranking import top
from groundswell.operators.recurrence import with_recurrences
from groundswell.operators.scoring import (
    event_history_window,
    gap,
    roll_up,
    compute_score_history,
    score_terms,
)
from groundswell.sources.tables import load_answers
from groundswell.storage import materialize

# Every batch length must be a multiple of the first.
SWEPT_BATCHES_MS = (2_000, 10_000, 60_000)
SWEPT_PERIODS_MS = (10_000, 60_000, 600_000)
SWEPT_DECAY_PERCENTS = (10, 30, 50)
ALPHA_PERCENTS = (1, 2, 5, 10, 20, 30, 50, 70, 90)
DEFAULT_ALPHA_PERCENT = 50


def decay_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's final and peak score for nine combinations of period and decay.

    Returns one row per event and combination. Batch length and weight are held constant.
    """
    param_grid = {
        f"score_{period_ms}_{percent}": (period_ms, percent)
        for period_ms, percent in product(SWEPT_PERIODS_MS, SWEPT_DECAY_PERCENTS)
    }
    terms = {
        name: score_terms(ScoreRule(period_ms=period_ms, decay=percent / 100))
        for name, (period_ms, percent) in param_grid.items()
    }
    result_structs = [
        F.struct(
            F.lit(period_ms).alias("period_ms"),
            F.lit(percent).alias("decay_percent"),
            F.max_by(name, "batch_no").alias("score"),
            _max_ignoring_nan(name).alias("peak_score"),
        )
        for name, (period_ms, percent) in param_grid.items()
    ]
    return (
        with_recurrences(
            roll_up(load_answers(spark, data_dir)), ["event_id"], "batch_no", terms
        )
        .groupBy("event_id")
        .agg(F.array(*result_structs).alias("results"))
        .select("event_id", F.inline("results"))
    )


def batch_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's final and peak score for three batch lengths.

    Scores depend on batch length because no decay applies within a batch or between batches less
    than one period apart. This shows how changing the trigger interval would affect leaderboards.
    """
    base_ms = SWEPT_BATCHES_MS[0]
    base_df = materialize(
        roll_up(load_answers(spark, data_dir), rule=ScoreRule(batch_ms=base_ms))
    )

    def compute_scores(batch_ms: int) -> DataFrame:
        batch_no = floor_div(F.col("batch_no"), batch_ms // base_ms).alias("batch_no")
        rollup_df = base_df.groupBy("event_id", batch_no).agg(
            F.sum("yes_rows").alias("yes_rows"), F.max("last_mtime").alias("last_mtime")
        )
        return (
            compute_score_history(rollup_df)
            .groupBy("event_id")
            .agg(
                F.lit(batch_ms).alias("batch_ms"),
                F.count("*").alias("batch_count"),
                F.max_by("score", "batch_no").alias("score"),
                _max_ignoring_nan("score").alias("peak_score"),
            )
        )

    return reduce(lambda acc, df: acc.union(df), map(compute_scores, SWEPT_BATCHES_MS))


def score_state_growth(
    spark: SparkSession, data_dir: str, kept_minutes: int = 5
) -> DataFrame:
    """Count the events in the scoring state per minute, with and without expiry.

    The difference is the state that a TTL of `kept_minutes` would save.
    """
    minute_no = F.col("minute_no")
    window = Window.partitionBy("event_id").orderBy("minute_no")
    retained_until = F.least(F.lead(minute_no).over(window), minute_no + kept_minutes)
    deltas_df = (
        load_answers(spark, data_dir)
        .filter(is_scorable())
        .select("event_id", arrival_slot(MINUTE_MS).alias("minute_no"))
        .distinct()
        .withColumns(
            {"new": F.lag(minute_no).over(window).isNull(), "until": retained_until}
        )
        .selectExpr(
            "stack(2, minute_no, 1, new, until, -1, false) AS (minute_no, change, is_new)"
        )
    )
    # An unpartitioned window is safe: it sees one row per minute, regardless of archive size.
    cumulative_window = Window.orderBy("minute_no")
    minute_counts_df = deltas_df.groupBy("minute_no").agg(
        slot_start(minute_no, MINUTE_MS).alias("minute_start"),
        F.count_if(F.col("change") > 0).alias("active_events"),
        F.count_if("is_new").alias("new_events"),
        F.sum(F.count_if("is_new")).over(cumulative_window).alias("held_for_ever"),
        F.sum(F.sum("change")).over(cumulative_window).alias("held_with_expiry"),
    )
    return minute_counts_df.filter("active_events > 0").drop("minute_no")


def trend_board_backtest(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    horizon_batches: int = 6,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Backtest how well rankings by score and by raw counts predict near-term demand.

    Demand is an event's yes RSVP count over the next `horizon_batches` (one minute by default).
    Each batch has four leaderboards, `ranked_by` 'score', 'batch_rows', 'rows_so_far' and 'demand'
    (the ground truth). Returns one row per leaderboard with its total demand and `hits`, the number
    of its events with nonzero demand that are also on the ground-truth leaderboard.
    """
    horizon_window = event_history_window().rangeBetween(1, horizon_batches)
    rollup_df = roll_up(load_answers(spark, data_dir), rule=rule)
    history_df = compute_score_history(
        rollup_df.withColumn(
            "demand", F.zeroifnull(F.sum("yes_rows").over(horizon_window))
        ),
        rule,
    )
    metrics = {
        "score": round_for_ranking(F.col("score")),
        "batch_rows": F.col("yes_rows"),
        "rows_so_far": F.col("yes_count"),
        "demand": F.col("demand"),
    }
    metric_entries = F.explode(
        F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    )
    candidates_df = history_df.filter(is_finite(F.col("score"))).select(
        "batch_no", "event_id", "demand", metric_entries.alias("ranked_by", "measure")
    )
    ranked_df = top(
        candidates_df, size, ["batch_no", "ranked_by"], [F.desc("measure"), "event_id"]
    )
    in_ground_truth = F.bool_or(F.col("ranked_by") == "demand").over(
        Window.partitionBy("batch_no", "event_id")
    )
    return (
        ranked_df.withColumn("is_hit", in_ground_truth & (F.col("demand") > 0))
        .groupBy("batch_no", "ranked_by")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("demand").alias("demand_rows"),
            F.count_if("is_hit").alias("hits"),
        )
    )


def late_batch_audit(
    spark: SparkSession, data_dir: str, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """List events inflated by late batches, with their peak scores with and without clamping.

    Returns one row per event whose mtime moved backwards by at least one full period.
    """
    unclamped = replace(rule, clamp=False)
    clamped = replace(rule, clamp=True)
    terms = {"score": score_terms(unclamped), "clamped_score": score_terms(clamped)}
    rollup_df = roll_up(load_answers(spark, data_dir), rule=rule)
    return (
        with_recurrences(
            rollup_df, ["event_id"], "batch_no", terms, {"gap": gap(unclamped)}
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("batch_count"),
            F.count_if(F.col("gap") < 0).alias("late_batches"),
            F.min("gap").alias("least_gap"),
            _max_ignoring_nan("score").alias("peak_score"),
            _max_ignoring_nan("clamped_score").alias("clamped_peak"),
        )
        .filter("late_batches > 0")
    )


def fit_smoothing_factor(
    spark: SparkSession, data_dir: str, least_rows: int = 100
) -> DataFrame:
    """Find the smoothing factor with the lowest next-batch MSE for each high-volume topic.

    Empty batches count as zeros without being materialized: the level only decays across a run of
    them, so their squared errors form a geometric series.
    """
    rsvps_df = load_answers(spark, data_dir)
    rsvps_df = rsvps_df.withColumn("batch_no", arrival_slot(DEFAULT_RULE.batch_ms))
    min_batch, max_batch = (
        rsvps_df.agg(F.min("batch_no"), F.max("batch_no")).fillna(0).first()
    )
    series_df = (
        rsvps_df.filter(is_yes())
        .select("batch_no", explode_topics())
        .groupBy("topic", "batch_no")
        .agg(F.count("*").alias("value"))
    )
    window = Window.partitionBy("topic").orderBy("batch_no")
    batch_gap = F.col("batch_no") - F.lag("batch_no").over(window)
    previous_value = F.lag("value").over(window)
    zeros_after = (
        F.lead("batch_no", default=max_batch + 1).over(window) - F.col("batch_no") - 1
    )

    level_terms, errors = {}, {}
    for percent in ALPHA_PERCENTS:
        alpha = percent / 100
        decay_factor = 1 - percent / 100
        level_col = f"level_{percent}"
        increment = alpha * previous_value * F.pow(decay_factor, batch_gap - 1)
        level_terms[level_col] = F.pow(decay_factor, batch_gap), F.coalesce(
            increment, F.lit(0.0)
        )
        residual = F.col("value") - F.col(level_col)
        geometric_sum = (1 - F.pow(decay_factor**2, "zeros_after")) / (
            1 - decay_factor**2
        )
        squared_error = (
            residual**2 + (F.col(level_col) + alpha * residual) ** 2 * geometric_sum
        )
        errors[percent] = F.sum(squared_error) / (max_batch - min_batch + 1)
    best = F.least(
        *(F.struct(e.alias("error"), F.lit(p).alias("p")) for p, e in errors.items())
    )
    return (
        with_recurrences(
            series_df, ["topic"], "batch_no", level_terms, {"zeros_after": zeros_after}
        )
        .groupBy("topic")
        .agg(
            F.sum("value").alias("yes_rows"),
            best["p"].alias("alpha_percent"),
            best["error"].alias("best_error"),
            errors[DEFAULT_ALPHA_PERCENT].alias("default_error"),
        )
        .filter(F.col("yes_rows") >= least_rows)
    )


def _max_ignoring_nan(col_name: str) -> Column:
    return F.max(F.when(~F.isnan(col_name), F.col(col_name)))
