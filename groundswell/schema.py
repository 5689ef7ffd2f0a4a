"""The canonical RSVP record schema and the schemas of the related tables and directories."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Third-party services where a member can link an account, in wire format order.
SERVICES = ("facebook", "twitter", "tumblr", "flickr", "linkedin")

# The wire format. Field names and order are fixed by the feed; times are epoch milliseconds.
RECORD = struct(
    venue=struct(venue_name=TEXT, lon=DOUBLE, lat=DOUBLE, venue_id=LONG),
    visibility=TEXT,
    response=TEXT,
    guests=LONG,
    member=struct(
        member_id=LONG,
        photo=TEXT,
        member_name=TEXT,
        other_services=struct(
            **{service: struct(identifier=TEXT) for service in SERVICES}
        ),
    ),
    rsvp_id=LONG,
    mtime=LONG,
    event=struct(event_name=TEXT, event_id=TEXT, time=LONG, event_url=TEXT),
    group=struct(
        group_topics=ArrayType(struct(urlkey=TEXT, topic_name=TEXT)),
        group_city=TEXT,
        group_country=TEXT,
        group_id=LONG,
        group_name=TEXT,
        group_lon=DOUBLE,
        group_urlname=TEXT,
        group_lat=DOUBLE,
        group_state=TEXT,
    ),
)

# The broker topic that the producer writes to and consumers read from.
LOG_NAME = "rsvp_events"

# The archive has one column per top-level field and renames `group`, which is a SQL keyword.
ARCHIVE_COLUMNS = {name: "grp" if name == "group" else name for name in RECORD.names}
RSVPS = struct(
    message_id=LONG,
    arrived_at=INSTANT,
    **{ARCHIVE_COLUMNS[field.name]: field.dataType for field in RECORD},
)
FEED_CHUNKS = struct(
    connection_id=LONG, chunk_no=LONG, arrived_at=INSTANT, http_status=INT, body=BYTES
)
FEED_LINES = struct(line_id=LONG, arrived_at=INSTANT, body=TEXT)
MESSAGES = struct(
    partition_no=LONG,
    offset_no=LONG,
    arrived_at=INSTANT,
    message_key=TEXT,
    payload=BYTES,
)
POLLED_MESSAGES = StructType([*MESSAGES, StructField("poll_no", LONG)])
PUBLISHED_MESSAGES = StructType([*MESSAGES, StructField("log_name", TEXT)])
SAVED_SCORES = struct(
    event_id=TEXT,
    event_topics=ArrayType(TEXT),
    score=DOUBLE,
    last_mtime=LONG,
    yes_count=LONG,
)
STORED_OFFSETS = struct(
    consumer_name=TEXT, partition_no=LONG, offset_no=LONG, stored_at=INSTANT
)


def get_leaf_types(data_type: DataType, path: str = "") -> dict[str, DataType]:
    """Map each scalar field's dotted path to its type. Paths omit array indices."""
    if isinstance(data_type, ArrayType):
        return get_leaf_types(data_type.elementType, path)
    if not isinstance(data_type, StructType):
        return {path.lstrip("."): data_type}
    leaf_types = {}
    for field in data_type:
        leaf_types |= get_leaf_types(field.dataType, f"{path}.{field.name}")
    return leaf_types


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune `schema` to the fields named by the dotted `paths`, preserving field order."""
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    paths = list(paths)
    selected_fields = {}
    for field in schema:
        prefix = f"{field.name}."
        nested_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return struct(**selected_fields)
