"""Archive maintenance jobs: deduplication, upserts, compaction and change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import (
    arrival_order,
    all_not_null,
    join_names,
    topic_set,
)
from groundswell.operators.ordered import with_next, with_previous, with_row_number
from groundswell.sinks.compacted_archive import CompactedArchive
from groundswell.sinks.event_catalog import EventCatalog
from groundswell.sinks.tables import VersionedTable, resolve_output_folder
from groundswell.sources.replay import Replay
from groundswell.sources.tables import load_answers, load_for_decoding
from groundswell.storage import materialize
from groundswell.streaming.archive import deduplicate_resends
from groundswell.streaming.attendance import VERSION_FIELDS, keep_current_rsvps


def dedupe_rsvps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages that duplicate an answer received within the previous ten minutes.

    Scores count every message, so duplicates would inflate them. A dropped message still extends
    the deduplication window, and a changed answer is not a duplicate. Returns one row per retained
    message.
    """
    with Replay(load_for_decoding(spark, data_dir, "rsvps"), "dedupe") as replay:
        deduplicated = deduplicate_resends(
            replay.stream, replay.folder("rsvps"), replay.job
        )
        replay.play()
    return deduplicated.read().select(
        "message_id", "arrived_at", "rsvp_id", "mtime", "response", "event.event_id"
    )


def current_rsvps_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the answer stream into a table holding the latest version of each RSVP.

    Returns one row per RSVP: its latest version by `mtime` (ties broken by latest arrival) and the
    time of its first version. Rows with a null `rsvp_id` or `mtime` are quarantined.
    """
    answers = load_answers(spark, data_dir).select("rsvp_id", *VERSION_FIELDS)
    with Replay(answers, "current-rsvps") as replay:
        table = keep_current_rsvps(
            replay.stream,
            replay.folder("rsvps"),
            replay.folder("quarantine"),
            replay.job,
        )
        replay.play()
    return table.read().drop("arrived_at")


def event_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert event names, times and venues from the archive into the catalog.

    Rerunning with the same `output` merges only unprocessed answers.
    """
    catalog = EventCatalog(spark, resolve_output_folder(spark, output, "event-catalog"))
    catalog.catch_up(load_answers(spark, data_dir))
    return catalog.read()


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append answers to an archive and compact its small files.

    Each hourly partition is sorted by event, so replaying one event scans little data. Duplicate
    rows are removed. Rerunning with the same `output` rewrites only partitions with new rows.
    Returns one row per message, with its `folder` and its file number within that folder.
    """
    archive = CompactedArchive(
        spark, resolve_output_folder(spark, output, "compaction")
    )
    archive.catch_up(load_for_decoding(spark, data_dir, "rsvps"))
    archive.compact()
    fields = ["arrived_at", "rsvp_id", "event.event_id", "response", "mtime"]
    return archive.read().select("message_id", "folder", "file_no", *fields)


def group_topic_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each group's topic history as a type 2 slowly changing dimension (SCD).

    This supports point-in-time attribution of scores to topics. A new version starts whenever the
    topic set differs from the previous answer's in `mtime` order, ignoring list order and
    duplicates. The current version has a null `valid_to`.
    """
    group_keys = ["group_id"]
    snapshots = materialize(
        load_answers(spark, data_dir)
        .filter(all_not_null("group_id", "mtime", "topic_names"))
        .groupBy(*group_keys, "mtime")
        .agg(F.max_by("topic_names", arrival_order()).alias("topic_names"))
        .select(*group_keys, "mtime", F.sort_array(topic_set()).alias("topics"))
    )
    lagged = with_previous(snapshots, group_keys, "mtime", "topics")
    changes = materialize(
        lagged.filter("NOT topics <=> previous.topics").drop("previous")
    )
    versions = with_next(
        with_row_number(changes, group_keys, "mtime", "version_no"), group_keys, "mtime"
    )
    history = versions.select(
        *group_keys,
        F.col("version_no").cast("int"),
        join_names("topics").alias("topics"),
        F.col("mtime").alias("valid_from"),
        F.col("next.mtime").alias("valid_to"),
    )
    return VersionedTable(
        spark, resolve_output_folder(spark, output, "topic-history")
    ).replace(history)
