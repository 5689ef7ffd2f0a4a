"""Prediction of the probability that a yes RSVP is cancelled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null, is_yes, version_order
from groundswell.functions.times import HOUR_MS, MINUTE_MS, floor_div
from groundswell.learning.regression import fit_logistic_regression
from groundswell.operators.skew import skew_aware_join
from groundswell.storage import materialize

# Group history is computed as of the start of the time slot containing the yes answer.
HISTORY_SLOT_MS = 5 * MINUTE_MS

_ANSWER_FEATURES = {
    "guests": "least(greatest(guests, 0), 5)",
    "no_photo": "photo IS NULL",
    "no_venue": "venue_id IS NULL",
    "is_limited": "visibility <=> 'public_limited'",
    "no_start": "event_time IS NULL",
    "notice": f"log1p(greatest((double(event_time) - mtime) / {HOUR_MS}, 0))",
}
_GROUP_FEATURE = "log((nvl(earlier_no, 0) + 2) / (nvl(earlier_yes, 0) + 10))"


def cancellation_chances(answers: DataFrame, is_test: Column) -> DataFrame:
    """Return the `cancelled` label and predicted `cancel_chance` for each RSVP with a yes answer.

    Fits a logistic regression on features of the first yes answer and the group's prior ratio of
    no to yes answers. RSVPs matching `is_test` are excluded from both training and group history.
    """
    answers = answers.filter(all_not_null("rsvp_id", "mtime")).withColumns(
        {"is_test": is_test, "slot_no": floor_div(F.col("mtime"), HISTORY_SLOT_MS)}
    )
    answer_features = (
        F.expr(sql).alias(name) for name, sql in _ANSWER_FEATURES.items()
    )
    answer_struct = F.struct("mtime", "group_id", "slot_no", *answer_features)
    rsvps = materialize(
        answers.groupBy("rsvp_id", "is_test")
        .agg(
            F.min_by(answer_struct, F.when(is_yes(), version_order())).alias(
                "first_yes"
            ),
            F.expr("max(if(response = 'no', mtime, NULL)) AS last_no"),
        )
        .filter(all_not_null("first_yes"))
        .selectExpr("rsvp_id", "is_test", "first_yes.*", "last_no")
        .withColumn("cancelled", F.expr("coalesce(last_no > mtime, false)"))
    )
    rsvps = skew_aware_join(
        rsvps,
        _aggregate_group_history(answers),
        ["group_id", "slot_no"],
        "rsvp_id",
        "left",
    )
    features = [*map(F.col, _ANSWER_FEATURES), F.expr(_GROUP_FEATURE)]
    probability = fit_logistic_regression(
        rsvps.filter("NOT is_test"), features, "cancelled"
    )
    return rsvps.select(
        "rsvp_id", "cancelled", "is_test", probability.alias("cancel_chance")
    )


def _aggregate_group_history(answers: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group_id").orderBy("slot_no")
    history_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_counts = (
        F.sum(F.expr(f"count_if(response = '{response}' AND NOT is_test)"))
        .over(history_window)
        .alias(f"earlier_{response}")
        for response in ("yes", "no")
    )
    return (
        answers.filter(all_not_null("group_id"))
        .groupBy("group_id", "slot_no")
        .agg(*prior_counts)
    )
