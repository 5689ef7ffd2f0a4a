"""Health metrics for the log's partitions and consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.operators.decoding import decode_avro, with_decoded_fields
from groundswell.operators.offsets import compute_consumer_lag, find_offset_rewinds
from groundswell.operators.ordered import with_previous
from groundswell.sources.tables import load_for_decoding, load_table

# Record fields that a producer could use as the message key instead of the random key.
CANDIDATE_KEYS = ("rsvp_id", "member.member_id", "event.event_id", "group.group_id")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag as the number of pending messages and the arrival time of the oldest.

    Returns one row per consumer and partition. Offsets have gaps, so lag is computed by counting
    messages rather than subtracting offsets. Without a committed offset, all messages are pending.
    """
    messages = load_table(spark, data_dir, "rsvp_messages")
    return compute_consumer_lag(messages, load_table(spark, data_dir, "stored_offsets"))


def offset_rewind_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consumer offset rewind and the number of messages it redelivered.

    A consumer that is not idempotent will have double-counted these messages.
    """
    messages = load_table(spark, data_dir, "rsvp_messages")
    return find_offset_rewinds(messages, load_table(spark, data_dir, "stored_offsets"))


def message_key_balance(
    spark: SparkSession, data_dir: str, partitions: int = 64
) -> DataFrame:
    """Measure partition skew for each candidate message key, given the number of `partitions`.

    Unlike the random key, a record field preserves per-key ordering, at the cost of skew.
    `imbalance` is the busiest partition's load divided by the mean. Messages with a null key are
    distributed by offset.
    """
    messages = load_for_decoding(spark, data_dir, "rsvp_messages")
    key_names = ["message_key", *(path.rpartition(".")[2] for path in CANDIDATE_KEYS)]
    key_columns = [F.col(name).cast("string").alias(name) for name in key_names]
    target_partition = F.pmod(
        F.coalesce(F.crc32("key"), "offset_no"), F.lit(partitions)
    )
    return (
        with_decoded_fields(messages, *CANDIDATE_KEYS)
        .unpivot("offset_no", key_columns, "key_field", "key")
        .groupBy("key_field", target_partition)
        .agg(
            F.count("*").alias("load"),
            F.count_if(~all_not_null("key")).alias("keyless"),
        )
        .groupBy("key_field")
        .agg(
            F.sum("keyless").alias("keyless_messages"),
            (partitions - F.count("*")).alias("idle_partitions"),
            F.max("load").alias("busiest_load"),
            (F.max("load") * partitions / F.sum("load")).alias("imbalance"),
        )
    )


def message_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit partitions for size, offset gaps, out-of-order timestamps, retries and bad payloads.

    Returns one row per partition. A retry is a message whose key already appeared in the partition.
    """
    messages = load_table(spark, data_dir, "rsvp_messages")
    sequence_stats = (
        with_previous(messages, ["partition_no"], "offset_no", "arrived_at")
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("message_count"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.expr("count_if(offset_no > previous.offset_no + 1) AS gap_count"),
            F.expr("count_if(arrived_at < previous.arrived_at) AS backward_count"),
            F.expr("count(message_key) - count(DISTINCT message_key) AS retry_count"),
        )
    )
    payload_stats = (
        decode_avro(load_for_decoding(spark, data_dir, "rsvp_messages"), ["rsvp_id"])
        .groupBy("partition_no")
        .agg(
            F.count_if(~all_not_null("record")).alias("invalid_count"),
            F.expr("sum(coalesce(octet_length(payload), 0)) AS payload_bytes"),
        )
    )
    return sequence_stats.join(payload_stats, "partition_no")
