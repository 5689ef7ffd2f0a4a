"""Stateful framing of the feed across micro-batches.

Each connection's state holds its scanner position and any chunks buffered behind a sequence gap.
The bytes of an incomplete object are appended to a tails folder and read back only when the object
completes. The cost of a micro-batch thus scales with its own input, even after an unmatched brace.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions import braces
from groundswell.functions.records import all_not_null
from groundswell.functions.times import DAY_MS, MINUTE_MS
from groundswell.operators.framing import (
    assemble_objects,
    split_into_fragments,
    select_tail_fragments,
)
from groundswell.operators.sequencing import summarize_chunks, with_sequence_status
from groundswell.schema import BYTES, INSTANT, INT, LONG, struct
from groundswell.session import run_concurrently
from groundswell.sinks.tables import TriggerStateTable, append_once
from groundswell.storage import SharedPath
from groundswell.streaming.job import StreamJob, cached

GAP_WAIT_MS = 5 * MINUTE_MS
# A connection that is idle for this long is considered closed, and its state is evicted.
IDLE_TIMEOUT_MS = 7 * DAY_MS

_CHUNK_COLUMNS = ["connection_id", "chunk_no", "arrived_at", "body"]
_OBJECT_KEYS = ["connection_id", "object_no"]
# A buffered chunk or, if `body` is null, the scan state after a connection's last framed chunk.
# `tail_since` is the trigger that stored the first bytes of its incomplete object.
_STATE_SCHEMA = struct(
    connection_id=LONG,
    chunk_no=LONG,
    arrived_at=INSTANT,
    body=BYTES,
    mode=INT,
    depth=LONG,
    object_no=LONG,
    start_byte=LONG,
    tail_since=LONG,
)


def frame_stream(
    chunks: DataFrame,
    handler: Callable[[DataFrame, int], None],
    quarantine: str,
    job: StreamJob,
    gap_wait_ms: int = GAP_WAIT_MS,
) -> None:
    """Pass the objects completed in each micro-batch to `handler`, which must be idempotent.

    Chunks after a sequence gap are buffered until the gap is filled, the feed's arrival time is
    `gap_wait_ms` past theirs, or the stream ends. Duplicate chunks and chunks that arrive after
    their gap was skipped go to `quarantine`.
    """
    state_table = TriggerStateTable(
        job.spark, f"{job.checkpoint}/connections", _STATE_SCHEMA
    )
    tails_path = SharedPath(job.spark, job.checkpoint) / "tails"

    def frame_micro_batch(micro_batch: DataFrame, trigger_no: int) -> None:
        previous_state = state_table.before(trigger_no)
        scan_states, buffered_chunks = previous_state.filter(
            ~all_not_null("body")
        ), previous_state.filter(all_not_null("body")).select(*_CHUNK_COLUMNS)
        ready_chunks = (
            micro_batch.filter("NOT is_end")
            .select(*_CHUNK_COLUMNS)
            .union(buffered_chunks)
        )
        last_framed = scan_states.selectExpr("connection_id", "chunk_no AS last_framed")
        now_ms, is_contiguous = summarize_chunks(ready_chunks, last_framed)
        if now_ms is None:
            return
        if is_contiguous:
            buffered_chunks = buffered_chunks.limit(0)
        else:
            is_timed_out = F.unix_millis("arrived_at") + gap_wait_ms <= now_ms
            sequenced_chunks = with_sequence_status(
                ready_chunks,
                last_framed,
                is_timed_out | micro_batch.filter("is_end").exists(),
            )
            ready_chunks, buffered_chunks, rejected_chunks = (
                sequenced_chunks.filter(F.col("turn") == status).drop("turn")
                for status in ("ready", "waiting", "missed")
            )
            append_once(rejected_chunks, quarantine, trigger_no)
        with cached(
            split_into_fragments(
                ready_chunks, scan_states, may_have_gaps=not is_contiguous
            )
        ) as fragments:
            objects = assemble_objects(
                _with_buffered_prefixes(fragments, scan_states, tails_path)
            )
            tail_fragments = select_tail_fragments(fragments).filter("length(body) > 0")
            is_active = F.unix_millis("arrived_at") > now_ms - IDLE_TIMEOUT_MS
            next_scan_states = _update_scan_states(
                fragments, scan_states, trigger_no
            ).filter(is_active)
            run_concurrently(
                job.spark,
                lambda: handler(objects, trigger_no),
                lambda: append_once(tail_fragments, tails_path.address, trigger_no),
                lambda: state_table.store(
                    trigger_no, next_scan_states.unionByName(buffered_chunks, True)
                ),
            )

    job.for_each_trigger(
        "publish", job.with_end(chunks.select(*_CHUNK_COLUMNS)), frame_micro_batch
    )


def _with_buffered_prefixes(
    fragments: DataFrame, scan_states: DataFrame, tails_path: SharedPath
) -> DataFrame:
    """Add the stored prefixes of the objects that `fragments` complete."""
    completed_objects = scan_states.filter(all_not_null("tail_since")).join(
        fragments.filter("kind = 'part'"), _OBJECT_KEYS, "semi"
    )
    (first_trigger_no,) = completed_objects.agg(F.min("tail_since")).first()
    if first_trigger_no is None:
        return fragments
    folders = (
        f"{tails_path.address}/part={n}"
        for n in tails_path.numbers("part")
        if n >= first_trigger_no
    )
    stored_fragments = fragments.sparkSession.read.schema(fragments.schema).parquet(
        *folders
    )
    return fragments.unionByName(
        stored_fragments.join(completed_objects, _OBJECT_KEYS, "semi").withColumn(
            "kind", F.lit("part")
        )
    )


def _update_scan_states(
    fragments: DataFrame, scan_states: DataFrame, trigger_no: int
) -> DataFrame:
    is_incomplete = F.col("mode") != braces.OUTSIDE
    end_states = select_tail_fragments(fragments).withColumns(
        {
            "start_byte": F.col("start_byte") + F.length("body"),
            "tail_since": F.when(is_incomplete, F.lit(trigger_no).cast("long")),
        }
    )
    latest_state = F.max(
        F.struct("chunk_no", "arrived_at", "mode", "depth", "object_no", "start_byte")
    )
    last_object_start = F.max(
        F.struct("object_no", (-F.col("tail_since")).alias("since"))
    )
    return (
        scan_states.unionByName(end_states.select(*scan_states.columns))
        .groupBy("connection_id")
        .agg(
            latest_state.alias("latest"), (-last_object_start.since).alias("tail_since")
        )
        .select("connection_id", "latest.*", "tail_since")
    )
