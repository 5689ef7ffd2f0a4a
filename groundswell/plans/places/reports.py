"""Trend reports by city and geographic grid cell."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE
from groundswell.functions.geo import great_circle_km, to_cartesian, position
from groundswell.functions.records import (
    arrival_order,
    explode_topics,
    all_not_null,
    is_scorable,
    is_yes,
)
from groundswell.operators.ranking import score_ordering, top
from groundswell.operators.scoring import max_scorable_mtime
from groundswell.operators.skew import skew_aware_join
from groundswell.sources.tables import load_answers

# Powers of two, so that a coarse cell is made of whole cells of the finest grid.
CELLS_PER_DEGREE = (1, 4, 16)

_CITY_KEYS = ["group_country", "group_city"]


def nearby_trending_events(
    spark: SparkSession, data_dir: str, size: int = 5, radius_km: float = 50.0
) -> DataFrame:
    """Return the top events by heat within `radius_km` of each city, regardless of host city.

    Positions are bucketed into a 3D Cartesian grid, which avoids special cases at the antimeridian
    and poles. Each city is joined only to events in the eight cells that its radius can overlap.
    Events at the same position are equidistant from a city, so only the top `size` per position
    are kept before the join.
    """
    answers = _with_answer_heat(load_answers(spark, data_dir))
    events = answers.groupBy("event_id").agg(
        F.sum("heat").alias("heat"),
        _last_non_null(position("lat", "lon")).alias("venue"),
    )
    heat_ordering = score_ordering("heat", "event_id")
    candidates = top(
        events.filter(all_not_null("venue")), size, ["venue"], heat_ordering
    )
    cities = (
        answers.filter(all_not_null(*_CITY_KEYS))
        .groupBy(*_CITY_KEYS)
        .agg(_last_non_null(position("group_lat", "group_lon")).alias("centre"))
    )
    corners = product((-radius_km, radius_km), repeat=3)
    search_cells = F.array_distinct(
        F.array(*(_grid_cell_3d("centre", 2 * radius_km, c) for c in corners))
    )
    city_events = skew_aware_join(
        candidates.withColumn("cube", _grid_cell_3d("venue", 2 * radius_km)),
        cities.filter(all_not_null("centre")).withColumn(
            "cube", F.explode(search_cells)
        ),
        ["cube"],
        spread_by="event_id",
    )
    distance = great_circle_km(F.col("centre"), F.col("venue")).alias("distance_km")
    event_distances = city_events.select(*_CITY_KEYS, "event_id", "heat", distance)
    within_radius = event_distances.filter(F.col("distance_km") <= radius_km)
    return top(within_radius, size, _CITY_KEYS, heat_ordering)


def trend_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the heat of yes answers by grid cell at three zoom levels.

    Uses the venue position, falling back to the group position. Returns one row per zoom level and
    non-empty cell. Each answer decays continuously to the time of the latest answer, so the total
    heat is the same at every level.
    """
    max_resolution = max(CELLS_PER_DEGREE)
    location = F.coalesce(position("lat", "lon"), position("group_lat", "group_lon"))
    fine_cell_keys = [
        F.floor(location[axis] * max_resolution).alias(axis) for axis in ("lat", "lon")
    ]
    fine_cell_totals = (
        _with_answer_heat(load_answers(spark, data_dir))
        .filter(location.isNotNull())
        .groupBy("event_id", *fine_cell_keys)
        .agg(F.count("*").alias("yes_rows"), F.sum("heat").alias("heat"))
    )
    cell_keys = [
        F.floor(F.col(axis) * F.col("cells_per_degree") / max_resolution)
        .cast("int")
        .alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]
    return (
        fine_cell_totals.withColumn(
            "cells_per_degree", F.explode(F.lit(list(CELLS_PER_DEGREE)))
        )
        .groupBy("cells_per_degree", *cell_keys)
        .agg(
            F.sum("yes_rows").alias("yes_rows"),
            F.count_distinct("event_id").alias("event_count"),
            F.sum("heat").alias("heat"),
        )
    )


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yes answers, events and members at city, country and world level.

    These totals are the baseline for local trends. `place_level` distinguishes a rollup row from a
    place with a null name. Distinct counts are exact and are not additive across levels.
    """
    answers = load_answers(spark, data_dir).filter(is_yes())
    aggregates = [
        F.count("*").alias("yes_rows"),
        F.count_distinct("event_id").alias("event_count"),
        F.count_distinct("member_id").alias("member_count"),
    ]
    level = (
        F.when(F.grouping("group_city") == 0, "city")
        .otherwise("country")
        .alias("place_level")
    )
    subtotals = answers.groupingSets([_CITY_KEYS, _CITY_KEYS[:1]], *_CITY_KEYS).agg(
        level, *aggregates
    )
    # Aggregate the grand total separately: a third grouping set would emit no row for empty input.
    grand_total = answers.agg(F.lit("world").alias("place_level"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "place_level", *_CITY_KEYS, "yes_rows", "event_count", "member_count"
    )


def topic_city_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the time of their first yes answer for each topic, and compute their delay.

    Returns one row per topic and city. The delay is measured from the topic's first yes answer in
    any city. Tied cities share a rank.
    """
    topic_window = Window.partitionBy("topic").orderBy("first_mtime")
    return (
        load_answers(spark, data_dir)
        .filter(is_yes() & all_not_null("mtime", *_CITY_KEYS))
        .select(explode_topics(), *_CITY_KEYS, "mtime")
        .groupBy("topic", *_CITY_KEYS)
        .agg(F.count("*").alias("yes_rows"), F.min("mtime").alias("first_mtime"))
        .withColumns(
            {
                "delay_ms": F.try_subtract(
                    "first_mtime", F.min("first_mtime").over(topic_window)
                ),
                "city_order": F.rank().over(topic_window),
            }
        )
    )


def _with_answer_heat(answers: DataFrame) -> DataFrame:
    heat = DEFAULT_RULE.answer_heat(F.col("mtime"), F.col("now"))
    scorable = answers.filter(is_scorable()).withColumn(
        "now", max_scorable_mtime(answers)
    )
    return scorable.withColumn("heat", heat)


def _last_non_null(value: Column) -> Column:
    """Return an aggregate expression for the last non-null value in arrival order."""
    return F.max_by(value, F.when(value.isNotNull(), arrival_order()))


def _grid_cell_3d(
    position_col: str, side_km: float, shift_km: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    shifted = (
        coord + shift
        for coord, shift in zip(to_cartesian(F.col(position_col)), shift_km)
    )
    return F.array(*(F.floor(coord / side_km) for coord in shifted))
