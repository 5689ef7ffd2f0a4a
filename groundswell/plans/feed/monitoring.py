"""Monitoring for data that the producer silently drops or ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.operators.decoding import decode_json
from groundswell.operators.drift import find_unknown_fields
from groundswell.operators.framing import (
    assemble_objects,
    split_into_fragments,
    select_tail_fragments,
)
from groundswell.operators.ordered import with_previous
from groundswell.sources.tables import load_for_decoding, load_table
from groundswell.storage import materialize


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each connection's status, size, decode failures, truncated bytes and longest stall.

    The producer reports none of these, so this job surfaces them. Returns one row per connection.
    """
    chunks = load_table(spark, data_dir, "feed_chunks")
    chunk_sizes = chunks.withColumn("size", F.octet_length("body")).drop("body")
    idle_ms = F.expr(
        "(unix_micros(arrived_at) - unix_micros(previous.arrived_at)) div 1000"
    )
    traffic_stats = (
        with_previous(chunk_sizes, ["connection_id"], "chunk_no", "arrived_at")
        .groupBy("connection_id")
        .agg(
            F.min_by("http_status", "chunk_no").alias("http_status"),
            F.count("*").alias("chunk_count"),
            F.sum("size").alias("byte_count"),
            F.max(F.greatest(idle_ms, F.lit(0))).alias("longest_silence_ms"),
        )
    )
    fragments = materialize(split_into_fragments(chunks))
    object_counts = (
        decode_json(assemble_objects(fragments), "object_text")
        .groupBy("connection_id")
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(~all_not_null("reason")).alias("valid_count"),
        )
    )
    tail_sizes = (
        select_tail_fragments(fragments)
        .groupBy("connection_id")
        .agg(F.sum(F.octet_length("body")).alias("unfinished_bytes"))
    )
    count_cols = ["object_count", "valid_count", "unfinished_bytes"]
    health = traffic_stats.join(object_counts, "connection_id", "left").join(
        tail_sizes, "connection_id", "left"
    )
    return health.fillna(0, count_cols).select(
        "connection_id",
        "http_status",
        "chunk_count",
        "byte_count",
        *count_cols,
        "longest_silence_ms"
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed fields missing from the record schema, with their JSON type and time seen.

    The decoder ignores unknown fields, so this report shows when the schema needs to evolve.
    Returns one row per dotted path and type.
    """
    return find_unknown_fields(load_for_decoding(spark, data_dir, "feed_lines"))
