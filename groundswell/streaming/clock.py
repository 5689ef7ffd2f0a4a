"""Arrival-time watermarking on `arrived_at`, with an end-of-stream signal.

Spark only advances a watermark when data arrives, so the last batches of a finite stream would
never close. A second source therefore watches a signal folder and turns the end-of-stream signal
into a sentinel row with a far-future timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.functions.times import DAY_MS, LATEST_MS
from groundswell.sources.tables import stream_text

# Signal file contents. A tick only forces a trigger.
END_OF_STREAM, TICK = "end", "tick"

_END_OF_STREAM_MS = LATEST_MS + 36_500 * DAY_MS


def with_arrival_watermark(
    df: DataFrame, signal_folder: str, lateness_ms: int
) -> DataFrame:
    """Add a watermark that lags the latest arrival time by `lateness_ms`."""
    # The column must be nullable, or the state schema would depend on which input came first.
    end_ms = F.when(F.col("body") == END_OF_STREAM, _END_OF_STREAM_MS)
    signals = stream_text(df.sparkSession, signal_folder)
    sentinel_df = signals.select(
        F.timestamp_millis(end_ms).alias("arrived_at")
    ).dropna()
    return (
        df.unionByName(sentinel_df, allowMissingColumns=True)
        .withWatermark("arrived_at", f"{lateness_ms} milliseconds")
        .filter(F.unix_millis("arrived_at") < _END_OF_STREAM_MS)
    )


def with_end(df: DataFrame, signal_folder: str) -> DataFrame:
    """Add an `is_end` column that is true only for a sentinel row appended at end of stream."""
    signals = stream_text(df.sparkSession, signal_folder)
    sentinel_df = signals.filter(F.col("body") == END_OF_STREAM).select(
        F.lit(True).alias("is_end")
    )
    return df.withColumn("is_end", F.lit(False)).unionByName(
        sentinel_df, allowMissingColumns=True
    )


def is_end_of_stream(watermark_ms: int) -> bool:
    """Return whether the watermark marks end of stream; that trigger may still contain input."""
    return watermark_ms > LATEST_MS


def as_watermark_column(
    watermarked_df: DataFrame, timestamp: Column, name: str
) -> Column:
    """Mark `timestamp` as the event-time column by copying the watermark metadata."""
    return timestamp.alias(name, metadata=watermarked_df.schema["arrived_at"].metadata)


def disable_late_row_filter(watermarked_df: DataFrame) -> DataFrame:
    """Set `arrived_at` to null so the watermark still fires timeouts but drops no late rows."""
    null_arrived_at = as_watermark_column(
        watermarked_df, F.lit(None).cast("timestamp"), "arrived_at"
    )
    return watermarked_df.select(
        *(name for name in watermarked_df.columns if name != "arrived_at"),
        null_arrived_at,
    )
