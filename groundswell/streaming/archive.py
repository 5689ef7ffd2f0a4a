"""Streaming jobs that build and deduplicate the typed archive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.functions.records import all_not_null
from groundswell.functions.times import MINUTE_MS, floor_div
from groundswell.operators.answers import archive_columns, time_partition_columns
from groundswell.operators.decoding import decode_avro
from groundswell.sinks.tables import UpsertTable, append_once
from groundswell.streaming.job import OutputFolder, StreamJob, cached

DEDUP_WINDOW_MS = 10 * MINUTE_MS
# Leaves room for half a million partitions in a 64-bit message id.
OFFSETS_PER_PARTITION = 1 << 44

_DEDUP_KEYS = ["rsvp_id", "mtime", "response", "lone_message"]


def archive_messages(
    messages: DataFrame, archive: str, quarantine: str, job: StreamJob
) -> tuple[OutputFolder, OutputFolder]:
    """Append decoded records to `archive` and undecodable messages to `quarantine`.

    The archive has the schema of the `rsvps` table plus each message's log position. It is
    partitioned by the UTC `day` and `hour` of mtime, which are null if mtime is missing or outside
    the years 1970 to 9999. Each micro-batch is decoded once and adds one part to each folder.
    """
    envelope_columns = [name for name in messages.columns if name != "payload"]
    partition_columns = time_partition_columns(F.col("record.mtime"))

    def select_valid_records(df: DataFrame) -> DataFrame:
        valid_df = df.filter(all_not_null("record")).withColumns(
            {"message_id": _message_id(), **partition_columns}
        )
        return valid_df.select(
            "message_id", *envelope_columns, *archive_columns(), *partition_columns
        )

    def write_micro_batch(micro_batch: DataFrame, trigger_no: int) -> None:
        with cached(micro_batch) as df:
            append_once(
                select_valid_records(df), archive, trigger_no, list(partition_columns)
            )
            append_once(
                df.filter(~all_not_null("record")).drop("record"),
                quarantine,
                trigger_no,
            )

    decoded = decode_avro(messages)
    folders = (
        job.folder_of_parts(archive, select_valid_records(decoded).schema),
        job.folder_of_parts(quarantine, messages.schema),
    )
    invalid_payload = F.when(~all_not_null("record"), F.col("payload"))
    job.for_each_trigger(
        "archive", decoded.withColumn("payload", invalid_payload), write_micro_batch
    )
    return folders


def deduplicate_resends(
    rsvps: DataFrame, output: str, job: StreamJob, window_ms: int = DEDUP_WINDOW_MS
) -> OutputFolder:
    """Append archive rows unchanged, dropping duplicates within `window_ms` of an earlier delivery.

    Rows are duplicates if they share `rsvp_id`, `mtime` and `response`. A message with a null
    `rsvp_id` or `mtime` must also match on `message_id`. State holds only the latest delivery time
    per key, and only while a duplicate could still arrive.
    """

    def filter_new_increments(sendings: DataFrame) -> DataFrame:
        """Skip stored files, since each upsert already includes all unexpired deliveries."""
        return sendings.filter(F.col("increment_no") > state_table.last_increment())

    evict_expired = partial(
        _get_recent_deliveries, horizon_ms=window_ms + job.lateness_ms
    )
    state_table = UpsertTable(
        job.spark, f"{job.checkpoint}/sendings", filter_new_increments, most_parts=1
    )
    fallback_key = F.when(~all_not_null("rsvp_id", "mtime"), F.col("message_id")).alias(
        "lone_message"
    )

    def append_deduplicated(micro_batch: DataFrame, trigger_no: int) -> None:
        if state_table.has_applied(trigger_no):
            return
        sent_us = F.unix_micros("arrived_at").alias("sent_us")
        row = F.struct("*").alias("row")
        deliveries = micro_batch.select(
            "rsvp_id", "mtime", "response", fallback_key, sent_us, row
        )
        if state_table.exists():
            deliveries = deliveries.unionByName(
                state_table.read(), allowMissingColumns=True
            )
        with cached(_slots(deliveries, window_ms * 1000)) as slots:
            append_once(slots.filter("is_new").select("first.*"), output, trigger_no)
            state_table.upsert(trigger_no, evict_expired(slots))

    output_folder = job.folder_of_parts(output, rsvps.schema)
    job.for_each_trigger("dedupe", rsvps, append_deduplicated)
    return output_folder


def _message_id() -> Column:
    """Pack partition and offset into a single id that preserves their sort order.

    If they do not fit, add the offset to a hash of the partition, which still preserves order
    within the partition.
    """
    base_id = F.try_multiply("partition_no", F.lit(OFFSETS_PER_PARTITION))
    offset_no = F.when(
        F.col("offset_no").between(0, OFFSETS_PER_PARTITION - 1), F.col("offset_no")
    )
    hashed_id = F.try_add(F.shiftright(F.xxhash64("partition_no"), 1), "offset_no")
    return F.coalesce(
        base_id + offset_no, hashed_id, F.xxhash64("partition_no", "offset_no")
    )


def _slots(sendings: DataFrame, window_us: int) -> DataFrame:
    """Return the latest delivery time, `first` row and `is_new` flag per key and time slot.

    A slot is one window long, so its other rows duplicate the first and even heavy resends are
    reduced before the shuffle. Each delivery time is also copied to the next slot to check whether
    that slot's first row is a duplicate; slots holding only such copies are dropped. Deliveries
    loaded from state have a timestamp but no row.
    """
    slot_no = floor_div(F.col("sent_us"), window_us)
    current_slot = F.struct(slot_no.alias("slot_no"), "row")
    next_slot = F.struct((slot_no + 1).alias("slot_no"), F.lit(None).alias("row"))
    arrival_order = F.when(all_not_null("row"), F.struct("sent_us", "row.message_id"))
    first_us, previous_us = (
        F.when(condition, F.col("sent_us"))
        for condition in (all_not_null("row"), ~all_not_null("row"))
    )
    is_duplicate = F.coalesce(
        F.min(first_us) - F.max(previous_us) <= window_us, F.lit(False)
    )
    return (
        sendings.select(
            *_DEDUP_KEYS, "sent_us", F.inline(F.array(current_slot, next_slot))
        )
        .groupBy(*_DEDUP_KEYS, "slot_no")
        .agg(
            F.max("sent_us").alias("sent_us"),
            F.min_by("row", arrival_order).alias("first"),
            (F.bool_or(all_not_null("row")) & ~is_duplicate).alias("is_new"),
        )
        .filter(F.col("slot_no").eqNullSafe(slot_no))
    )


def _get_recent_deliveries(sendings: DataFrame, horizon_ms: int) -> DataFrame:
    """Return each key's latest delivery time, if within `horizon_ms` of the latest overall."""
    now_us = sendings.agg(F.max("sent_us")).scalar()
    recent_deliveries = sendings.filter(F.col("sent_us") >= now_us - horizon_ms * 1000)
    return recent_deliveries.groupBy(*_DEDUP_KEYS).agg(
        F.max("sent_us").alias("sent_us")
    )
