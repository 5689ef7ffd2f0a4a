"""Event demand models: forecasting, cancellation prediction and coordinated boost detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.times import MINUTE_MS, arrival_slot, slot_start
from groundswell.learning.boosts import detect_boosts
from groundswell.learning.cancellations import cancellation_chances
from groundswell.learning.demand import forecast_next_minute
from groundswell.sources.tables import load_answers


def forecast_event_demand(
    spark: SparkSession, data_dir: str, test_minutes: int = 30
) -> DataFrame:
    """Return next-minute demand forecasts and actuals for the last `test_minutes` full minutes.

    The result has one row per event and arrival minute with a 'yes' answer. These minutes are
    excluded from training, so it also serves as a backtest.
    """
    answers = load_answers(spark, data_dir)
    last_minute = answers.agg(F.max(arrival_slot(MINUTE_MS))).first()[0] or 0
    return forecast_next_minute(answers, last_minute - test_minutes, last_minute)


def predict_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each 'yes', holding out every fifth RSVP for testing.

    Returns one row per RSVP with a 'yes'. It is labeled `cancelled` if a 'no' follows its first
    'yes' in `mtime` order.
    """
    return cancellation_chances(
        load_answers(spark, data_dir), is_test=F.col("rsvp_id") % 5 == 0
    )


def detect_coordinated_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events whose trend score was inflated by coordinated accounts.

    Returns one row per event, with its most suspicious minute, the signal observed in that minute
    (`sign`), the portion of the score attributed to suspicious accounts, and `is_flagged`.
    """
    boosts = detect_boosts(load_answers(spark, data_dir))
    timestamped_boosts = boosts.withColumn(
        "minute_no", slot_start(F.col("minute_no"), MINUTE_MS)
    )
    return timestamped_boosts.withColumnRenamed("minute_no", "minute_start")
