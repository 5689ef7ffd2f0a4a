"""Projections of the nested record.

An *answer* is a flattened record, with one column named after each leaf field. `event.time` becomes
`event_time`, and the topic list becomes the arrays `urlkeys` and `topic_names`. Nearly all jobs
operate on answers; Spark prunes the leaf fields they do not read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.functions.decay import is_finite
from groundswell.functions.records import (
    explode_topics,
    all_not_null,
    is_scorable,
    is_yes,
    join_names,
    unscorable_reason,
)
from groundswell.functions.times import LATEST_MS, utc_day, utc_hour
from groundswell.schema import ARCHIVE_COLUMNS, SERVICES, get_leaf_types

_COLUMN_NAMES = {
    "event.time": "event_time",
    "group.group_topics.urlkey": "urlkeys",
    "group.group_topics.topic_name": "topic_names",
    **{f"member.other_services.{service}.identifier": service for service in SERVICES},
}

# Fields used by scoring and the maps.
SHORT_FIELDS = (
    "mtime",
    "event_id",
    "group_city",
    "group_country",
    "group_lat",
    "group_lon",
    "lat",
    "lon",
    "topic_names",
)


def archive_to_records(rsvps: DataFrame) -> DataFrame:
    """Convert archive rows to `message_id`, `arrived_at` and the nested `record`."""
    fields = ", ".join(
        f"'{field}', {column}" for field, column in ARCHIVE_COLUMNS.items()
    )
    return rsvps.selectExpr(
        "message_id", "arrived_at", f"named_struct({fields}) AS record"
    )


def archive_columns() -> list[Column]:
    """Return the fields of `record`, aliased to their archive column names."""
    return [
        F.col("record")[field].alias(column)
        for field, column in ARCHIVE_COLUMNS.items()
    ]


def time_partition_columns(mtime: Column) -> dict[str, Column]:
    """Return the UTC `day` and `hour` partition columns; null outside the years 1970 to 9999."""
    mtime = F.when(mtime.between(0, LATEST_MS), mtime)
    return {"day": utc_day(mtime), "hour": utc_hour(mtime)}


def to_answers(records: DataFrame) -> DataFrame:
    """Flatten `record` into its leaf fields, preserving the other columns."""
    fields = [
        f"record.{path} AS {_COLUMN_NAMES.get(path, path.rpartition('.')[2])}"
        for path in get_leaf_types(records.schema["record"].dataType)
    ]
    return records.selectExpr(
        *(name for name in records.columns if name != "record"), *fields
    )


def with_lists_as_text(answers: DataFrame) -> DataFrame:
    """Replace the arrays with `topic_count` and the strings `urlkeys` and `topics`, for reports."""
    aliases = {"urlkeys": "urlkeys", "topic_names": "topics"}
    names = answers.columns
    columns = [join_names(n).alias(aliases[n]) if n in aliases else n for n in names]
    first_array_index = min(names.index(name) for name in aliases if name in names)
    columns.insert(first_array_index, F.array_size("topic_names").alias("topic_count"))
    return answers.select(*columns)


def short_records(answers: DataFrame) -> DataFrame:
    """Select `message_id` and `SHORT_FIELDS` from the scorable "yes" answers."""
    return answers.filter(is_scorable()).select("message_id", *SHORT_FIELDS)


def find_unscorable_answers(answers: DataFrame) -> DataFrame:
    """Return the "yes" answers that cannot be scored, with a `reason` and ids for tracing."""
    id_cols = (
        "message_id",
        "arrived_at",
        "rsvp_id",
        "member_id",
        "group_id",
        "event_id",
        "mtime",
    )
    incomplete = answers.filter(is_yes() & ~all_not_null("mtime", "event_id"))
    return incomplete.select(*id_cols, unscorable_reason().alias("reason"))


def topic_listings(answers: DataFrame, id_col: str) -> DataFrame:
    """Return distinct pairs of `topic` and the event or group (`id_col`) that ever listed it."""
    # Many answers share the same few topic lists, so it is cheaper to deduplicate before exploding.
    topic_lists = (
        answers.filter(all_not_null(id_col)).select(id_col, "topic_names").distinct()
    )
    return topic_lists.select(explode_topics(), id_col).distinct()


def wire_record() -> Column:
    """Return `record` without null array elements, which neither JSON records nor Avro allow."""
    topics = F.array_compact("record.group.group_topics")
    return F.col("record").withField("group.group_topics", topics)


def to_json_lines(records: DataFrame) -> DataFrame:
    """Serialize each record as a JSON feed line in `value`.

    Non-finite coordinates are omitted because JSON cannot represent them.
    """
    record = wire_record()
    for path in ("venue.lon", "venue.lat", "group.group_lon", "group.group_lat"):
        coordinate = F.col(f"record.{path}")
        record = record.withField(path, F.when(is_finite(coordinate), coordinate))
    return records.select(
        F.to_json(record, {"ignoreNullFields": "true"}).alias("value")
    )
