"""Jobs that track topic popularity over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.records import explode_topics, all_not_null, is_yes
from groundswell.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    arrival_slot,
    floor_div,
    hour_label,
    slot_start,
    utc_day,
    utc_hour,
)
from groundswell.operators.ranking import top
from groundswell.sinks.tables import VersionedTable, resolve_output_folder
from groundswell.sources.replay import replay_answers
from groundswell.sources.tables import load_answers
from groundswell.streaming.frequent import frequent_topics, summarise_topics
from groundswell.streaming.windows import alert_on_topic_bursts, count_topics_sliding

# HyperLogLog sketches with 2 ** 13 buckets: at most 8 KB each, with a standard error of about 1%.
REACH_SKETCH_BITS = 13


def trending_spells(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Find each topic's streaks of consecutive minutes in the top `size`.

    Topics are ranked by yes RSVP count per minute of mtime. Returns one row per topic and streak,
    with the best rank reached.
    """
    minute_counts_df = _count_topics_per_slot(load_answers(spark, data_dir), MINUTE_MS)
    ranked_df = top(minute_counts_df, size, ["slot_no"], [F.desc("yes_rows"), "topic"])
    row_no = F.row_number().over(Window.partitionBy("topic").orderBy("slot_no"))
    return (
        ranked_df.withColumn("spell", F.col("slot_no") - row_no)
        .groupBy("topic", "spell")
        .agg(
            slot_start(F.min("slot_no"), MINUTE_MS).alias("spell_start"),
            F.count("*").alias("minute_count"),
            F.min("place").alias("best_place"),
            F.sum("yes_rows").alias("yes_rows"),
        )
        .drop("spell")
    )


def rising_topics(
    spark: SparkSession, data_dir: str, size: int = 10, window_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Rank topics by their increase in yes RSVPs over the previous window.

    Returns one row per mtime window and rank (`place`). Only topics with an increase are ranked.
    """
    window = Window.partitionBy("topic").orderBy("slot_no")
    is_adjacent = F.lag("slot_no").over(window) == F.col("slot_no") - 1
    previous_count = F.when(is_adjacent, F.lag("yes_rows").over(window)).otherwise(0)
    gains_df = _count_topics_per_slot(load_answers(spark, data_dir), window_ms).select(
        slot_start(F.col("slot_no"), window_ms).alias("window_start"),
        "topic",
        "yes_rows",
        previous_count.alias("previous_rows"),
        (F.col("yes_rows") - previous_count).alias("gain"),
    )
    return top(
        gains_df.filter("gain > 0"), size, ["window_start"], [F.desc("gain"), "topic"]
    )


def topic_reach_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each topic's distinct members per hour and overall from stored hourly HLL sketches.

    Returns one row per topic and arrival hour, plus an 'all' row per topic. Sketches are mergeable,
    so longer time spans can be computed later without rescanning the archive.
    """
    hour_ms = F.col("hour_no") * HOUR_MS
    hourly_df = (
        load_answers(spark, data_dir)
        .filter(is_yes() & all_not_null("member_id"))
        .select("member_id", arrival_slot(HOUR_MS).alias("hour_no"), explode_topics())
        .groupBy("topic", "hour_no")
        .agg(F.hll_sketch_agg("member_id", REACH_SKETCH_BITS).alias("sketch"))
        .withColumn("time_span", hour_label(utc_day(hour_ms), utc_hour(hour_ms)))
        .drop("hour_no")
    )
    stored_df = VersionedTable(
        spark, resolve_output_folder(spark, output, "reach")
    ).replace(hourly_df)
    overall_df = stored_df.groupBy("topic").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.lit("all").alias("time_span")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("member_estimate")
    return stored_df.unionByName(overall_df).select("topic", "time_span", estimate)


def topic_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a topic's per-minute yes RSVP count spikes above its decayed average.

    Returns one row per topic and arrival minute whose count is at least five and at least four
    times the `baseline` of the previous ten minutes.
    """
    with replay_answers(spark, data_dir, "bursts", "response", "topic_names") as replay:
        alerts = alert_on_topic_bursts(
            replay.stream, replay.folder("alerts"), replay.job
        )
        replay.play()
    return alerts.read().drop("moved_rows")


def topic_sliding_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's yes RSVPs in ten-minute windows that slide every two minutes.

    Provides raw counts to compare with the decayed score. Returns one row per topic and mtime
    window; a late RSVP updates the windows it falls in.
    """
    with replay_answers(
        spark, data_dir, "sliding", "response", "mtime", "topic_names"
    ) as replay:
        counts = count_topics_sliding(
            replay.stream, replay.folder("counts"), replay.job
        )
        replay.play()
    return counts.read()


def frequent_topics_stream(
    spark: SparkSession, data_dir: str, least_share: float = 0.004
) -> DataFrame:
    """Report the stream's most frequent topics (heavy hitters) from a fixed-size summary.

    Returns one row per topic guaranteed to have at least `least_share` of all mentions. Estimates
    never overcount, and undercount by at most 0.05% of all mentions.
    """
    with replay_answers(
        spark, data_dir, "frequent", "response", "topic_names"
    ) as replay:
        summary = summarise_topics(replay.stream, replay.folder("summary"), replay.job)
        replay.play()
    return frequent_topics(summary.read(), least_share)


def _count_topics_per_slot(rsvps_df: DataFrame, slot_ms: int) -> DataFrame:
    """Count yes RSVPs (`yes_rows`) per topic and mtime bucket (`slot_no`)."""
    return (
        rsvps_df.filter(is_yes() & all_not_null("mtime"))
        .select(floor_div(F.col("mtime"), slot_ms).alias("slot_no"), explode_topics())
        .groupBy("slot_no", "topic")
        .agg(F.count("*").alias("yes_rows"))
    )
