"""Track consumer offsets in the message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.functions.times import HOUR_MS
from groundswell.operators.ordered import with_previous, with_running_total
from groundswell.operators.skew import skew_aware_join
from groundswell.schema import STORED_OFFSETS
from groundswell.storage import materialize

_CONSUMER_PARTITION_KEYS = ["consumer_name", "partition_no"]
_PENDING_TYPE = "struct<pending_messages: bigint, oldest_pending: timestamp>"


def get_latest_offsets(stored_offsets: DataFrame) -> DataFrame:
    """Return the most recent `stored_offset` per consumer and partition, even if it is a rewind."""
    latest = F.max(F.struct("stored_at", "offset_no"))
    return (
        stored_offsets.filter(all_not_null("offset_no"))
        .groupBy("consumer_name", "partition_no")
        .agg(
            latest["offset_no"].alias("stored_offset"),
            latest["stored_at"].alias("stored_at"),
        )
    )


def get_unconsumed_messages(
    messages: DataFrame, stored_offsets: DataFrame, consumer: str
) -> DataFrame:
    """Return the messages after the consumer's stored offset, which is added as `resumed_after`."""
    consumer_offsets = get_latest_offsets(
        stored_offsets.filter(F.col("consumer_name") == consumer)
    )
    resume_offsets = consumer_offsets.selectExpr(
        "partition_no", "stored_offset AS resumed_after"
    )
    joined = skew_aware_join(
        messages, resume_offsets, ["partition_no"], spread_by="offset_no", how="left"
    )
    return joined.filter("resumed_after IS NULL OR offset_no > resumed_after")


def compute_consumer_lag(messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Count the messages pending after the stored offset for every consumer and partition.

    Without a stored offset, the whole partition is pending. To avoid replicating the log per
    consumer, messages are counted in the ranges between a partition's stored offsets, each of which
    is fully pending or fully consumed. The only cross join builds the report itself, with one row
    per consumer and partition.
    """
    latest_offsets = get_latest_offsets(stored_offsets).drop("stored_at")
    boundaries = latest_offsets.groupBy("partition_no").agg(
        F.collect_set("stored_offset").alias("marks")
    )
    lower_bound = F.expr(
        "array_max(filter(marks, mark -> mark < offset_no)) AS mark_before"
    )
    offset_ranges = materialize(
        skew_aware_join(
            messages, boundaries, ["partition_no"], spread_by="offset_no", how="left"
        )
        .groupBy("partition_no", lower_bound)
        .agg(
            F.count("*").alias("size"),
            F.max("offset_no").alias("end"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    descending_window = Window.partitionBy("partition_no").orderBy(
        F.desc_nulls_last("mark_before")
    )
    pending_stats = F.struct(
        F.zeroifnull(F.sum("size").over(descending_window)),
        F.min("oldest").over(descending_window),
    )
    consumer_lag = (
        latest_offsets.withColumn("mark_before", F.col("stored_offset"))
        .unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            *latest_offsets.columns, pending_stats.cast(_PENDING_TYPE).alias("after")
        )
        .filter(all_not_null("consumer_name"))
    )
    full_backlog = (
        F.struct(F.sum("size"), F.min("oldest")).cast(_PENDING_TYPE).alias("whole")
    )
    partitions = offset_ranges.groupBy("partition_no").agg(
        F.max("end").alias("last_offset"), full_backlog
    )
    consumer_partitions = (
        stored_offsets.select("consumer_name").distinct().crossJoin(partitions)
    )
    report = consumer_partitions.join(
        consumer_lag, _CONSUMER_PARTITION_KEYS, "left"
    ).withColumn("pending", F.coalesce("after", "whole"))
    return report.select(
        *_CONSUMER_PARTITION_KEYS, "stored_offset", "last_offset", "pending.*"
    )


def find_offset_rewinds(messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Return each consumer offset rewind with the number of messages to be replayed.

    Offsets have gaps, so the count is the difference between the two offsets' ranks in the log.
    """
    commits = materialize(
        stored_offsets.filter(all_not_null("offset_no"))
        .groupBy(
            *_CONSUMER_PARTITION_KEYS, F.unix_micros("stored_at").alias("stored_us")
        )
        .agg(F.max("offset_no").alias("offset_no"))
    )
    rewind_bounds = materialize(
        with_previous(
            commits,
            _CONSUMER_PARTITION_KEYS,
            "stored_us",
            "offset_no",
            width=HOUR_MS * 1000,
        )
        .filter("offset_no < previous.offset_no")
        .withColumn("offset_no", F.explode(F.array("offset_no", "previous.offset_no")))
    )
    offset_keys = ["partition_no", "offset_no"]
    all_offsets = messages.selectExpr(*offset_keys, "1L AS messages").union(
        rewind_bounds.selectExpr(*offset_keys, "0L")
    )
    message_counts = all_offsets.groupBy(*offset_keys).agg(
        F.sum("messages").alias("messages")
    )
    ranks = with_running_total(
        message_counts, ["partition_no"], "offset_no", "messages", "rank"
    )
    return (
        rewind_bounds.join(ranks, offset_keys)
        .groupBy(
            *_CONSUMER_PARTITION_KEYS,
            F.timestamp_micros("stored_us").alias("rewound_at")
        )
        .agg(
            F.max("offset_no").alias("from_offset"),
            F.min("offset_no").alias("to_offset"),
            (F.max("rank") - F.min("rank")).alias("replayed_messages"),
        )
    )


def advance(
    stored_offsets: DataFrame, processed_messages: DataFrame, consumer: str
) -> DataFrame:
    """Return `stored_offsets` plus a row for the highest processed offset in each partition.

    New rows are timestamped after the offset they supersede, even if clock skew put that one in the
    future.
    """
    consumer_offsets = get_latest_offsets(
        stored_offsets.filter(F.col("consumer_name") == consumer)
    )
    stored_at = F.expr(
        "greatest(current_timestamp(), stored_at + INTERVAL 1 MICROSECOND)"
    )
    new_offsets = (
        processed_messages.groupBy("partition_no")
        .agg(F.max("offset_no").alias("offset_no"))
        .join(consumer_offsets, "partition_no", "left")
        .withColumns({"consumer_name": F.lit(consumer), "stored_at": stored_at})
    )
    return stored_offsets.unionByName(new_offsets.select(*STORED_OFFSETS.names))
