"""Demand hotspots clustered by coordinates, independent of borders and place names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.geo import position
from groundswell.functions.records import arrival_order, all_not_null, is_yes
from groundswell.learning.hotspots import cluster_positions
from groundswell.sources.tables import load_answers


def venue_hotspots(spark: SparkSession, data_dir: str, hotspots: int = 20) -> DataFrame:
    """Cluster venues, weighted by their yes answers, into areas for local leaderboards.

    Returns one row per venue with a valid position, giving its latest known position, its hotspot
    and the hotspot's centre.
    """
    venues = (
        load_answers(spark, data_dir)
        .withColumn("place", position("lat", "lon"))
        .filter(is_yes() & all_not_null("venue_id", "place"))
        .groupBy("venue_id")
        .agg(
            F.max_by("place", arrival_order()).alias("place"),
            F.count("*").alias("yes_rows"),
        )
    )
    return cluster_positions(
        venues.select("venue_id", "place.*", "yes_rows"), "yes_rows", hotspots
    )
