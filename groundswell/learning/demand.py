"""Forecast the number of yes answers an event will receive in the next minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes
from groundswell.functions.times import MINUTE_MS, arrival_slot, slot_start
from groundswell.learning.regression import fit_linear_regression
from groundswell.storage import materialize

FEATURES = ("yes_rows", "momentum", "minute_before", "recent_rate", "earlier_rate")


def forecast_next_minute(
    answers: DataFrame, start_minute: int, end_minute: int
) -> DataFrame:
    """Forecast one minute ahead for each arrival minute in `[start_minute, end_minute)`.

    Both bounds are minutes since the epoch. The model is a linear autoregression trained on answers
    that arrived before the range. Variance grows with the count, so each training example is
    weighted by the inverse of its count.
    """
    event_minutes = materialize(_aggregate_event_minutes(answers))
    training_df = event_minutes.filter(F.col("minute_no") + 1 < start_minute)
    forecast = F.col("yes_rows")
    if not training_df.isEmpty():
        features = [F.col(name) for name in FEATURES]
        forecast = fit_linear_regression(
            training_df, features, "next_rows", weight=1 / F.col("yes_rows")
        )
    return event_minutes.filter(
        F.col("minute_no").between(start_minute, end_minute - 1)
    ).select(
        "event_id",
        slot_start(F.col("minute_no"), MINUTE_MS).alias("minute_start"),
        "yes_rows",
        "next_rows",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _aggregate_event_minutes(answers: DataFrame) -> DataFrame:
    """Aggregate yes answers into features and a label per event and arrival minute.

    `momentum` weights each answer by its offset within the minute, to capture a rising trend.
    """

    def count_in_window(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("event_id").orderBy("minute_no").rangeBetween(start, end)
        )
        return F.coalesce(F.sum("yes_rows").over(window), F.lit(0))

    offset_ms = F.pmod(F.unix_millis("arrived_at"), F.lit(MINUTE_MS))
    return (
        answers.filter(is_yes() & all_not_null("event_id"))
        .groupBy("event_id", arrival_slot(MINUTE_MS).alias("minute_no"))
        .agg(
            F.count("*").alias("yes_rows"),
            (F.sum(offset_ms) / MINUTE_MS).alias("momentum"),
        )
        .withColumns(
            {
                "minute_before": count_in_window(-1, -1),
                "recent_rate": count_in_window(-5, -2) / 4,
                "earlier_rate": count_in_window(-15, -6) / 10,
                "next_rows": count_in_window(1, 1),
            }
        )
    )
