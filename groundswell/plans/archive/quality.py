"""Data quality and arrival latency metrics for RSVP answers, per ten-minute arrival window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.functions.times import MINUTE_MS, arrival_slot, slot_start
from groundswell.sources.tables import load_answers

WINDOW_MS = 10 * MINUTE_MS

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_EMPTY_OR_UNTRIMMED_TEXT = "{0} = '' OR {0} != trim({0})"
_INVALID_LATITUDE = "{0} NOT BETWEEN -90 AND 90"
_INVALID_LONGITUDE = "{0} NOT BETWEEN -180 AND 180"

# SQL predicate templates that match non-null but invalid values in each field used for scoring.
ANOMALY_PREDICATES = {
    "response": "{0} NOT IN ('yes', 'no')",
    "mtime": "{0} > unix_millis(arrived_at)",
    "event_id": _EMPTY_OR_UNTRIMMED_TEXT,
    "group_city": _EMPTY_OR_UNTRIMMED_TEXT,
    "group_country": _EMPTY_OR_UNTRIMMED_TEXT,
    "group_lat": _INVALID_LATITUDE,
    "group_lon": _INVALID_LONGITUDE,
    "lat": _INVALID_LATITUDE,
    "lon": _INVALID_LONGITUDE,
    "group_topics": "array_size(array_compact({0})) = 0",
}


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and anomalous values in each field used for scoring.

    Returns one row per window and field. A spike in `null_rows` or `odd_rows` is usually the first
    sign that the feed has changed. Anomalies are defined by `ANOMALY_PREDICATES`.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.expr(predicate.format(name))).alias("odd_rows"),
        )
        for name, predicate in ANOMALY_PREDICATES.items()
    ]
    return (
        _load_windowed_answers(spark, data_dir)
        .withColumnRenamed("topic_names", "group_topics")
        .groupBy("window_start")
        .agg(F.array(*profiles).alias("profiles"))
        .select("window_start", F.inline("profiles"))
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles for tuning trigger intervals and lateness thresholds.

    Returns one row per window. Delay is arrival time minus `mtime`, and is negative if the member's
    clock is ahead. Count, min and max are exact; the quantiles come from a mergeable sketch.
    """
    delay_ms = F.try_subtract(F.unix_millis("arrived_at"), "mtime")
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay_ms, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        _load_windowed_answers(spark, data_dir)
        .filter(all_not_null("mtime"))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("row_count"),
            F.min(delay_ms).alias("min_ms"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
            F.max(delay_ms).alias("max_ms"),
        )
    )


def _load_windowed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    window_start = slot_start(arrival_slot(WINDOW_MS), WINDOW_MS)
    return load_answers(spark, data_dir).withColumn("window_start", window_start)
