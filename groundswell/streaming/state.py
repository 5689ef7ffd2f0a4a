"""Run a fold over a stream, keeping its state in Spark's state store.

Each task pre-aggregates its answers to one row per key and batch, which shrinks hot keys before the
only shuffle. The stateful step merges these partial aggregates, keeps a batch open until the
arrival clock has passed it, and then folds it into the key's state. Results are therefore
independent of trigger boundaries. An answer whose batch has already closed is not dropped: it is
reassigned to the oldest open batch and counted in that batch's `moved_rows`.

A call into Python takes milliseconds, while a fold step takes microseconds, so keys are hashed into
a few buckets with one call per bucket. State is still stored per key, so idle keys add no cost to a
trigger. Only a bucket's most recently written states are stored together, which saves hot keys two
state store round trips per trigger.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from enum import Enum, auto
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from groundswell.functions.times import arrival_slot
from groundswell.operators.combining import pre_aggregate, reduce_by_key
from groundswell.schema import BYTES, DOUBLE, LONG, TEXT, struct
from groundswell.streaming.clock import is_end_of_stream, disable_late_row_filter
from groundswell.streaming.folds import SAVED_BATCH, Batch, ExpiringFold, Fold
from groundswell.streaming.job import StreamJob

PAGE_ROWS = 10_000
RECENT_KEYS = 1024

_SPARK_TYPES = {int: LONG, float: DOUBLE, str: TEXT}
_BATCH_FIELDS = {
    name: _SPARK_TYPES[py_type] for name, py_type in Batch.__annotations__.items()
}
_PARTIAL_BATCH_SCHEMA = struct(key=TEXT, batch_no=LONG, **_BATCH_FIELDS)
_BATCH_KEYS = ["key", "batch_no"]
_ARRIVAL_ORDER = ["arrived_us", "partition_no", "message_id"]
_AGGREGATIONS = {
    "yes_rows": "sum",
    "moved_rows": "sum",
    "last_mtime": "max",
    "saved_score": "sum",
}


class BatchClosePolicy(Enum):
    """Determines when a batch is considered complete."""

    # As soon as a bucket sees a late enough arrival time, or else when the watermark passes.
    PROMPTLY = auto()
    # When the watermark passes. This is one trigger later, but the same trigger for all keys.
    IN_STEP = auto()
    # Each trigger is one batch, numbered by its wall-clock time in milliseconds.
    WITH_TRIGGER = auto()


def fold_batches(
    answers: DataFrame,
    key: str,
    fold: Fold,
    job: StreamJob,
    close_policy: BatchClosePolicy = BatchClosePolicy.PROMPTLY,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Apply `fold` to the batches of each `key` and return the emitted rows.

    `mtime`, `topic_names` and `moved_rows` are aggregated if present, and an existing `batch_no`
    overrides the arrival batch. Rows with a non-null `aside` string bypass the fold and are emitted
    immediately with only that value, so a single pass over the input can feed two outputs.
    `saved` is a stream in the `saved_scores` schema that delivers all its rows in the first trigger.
    """
    uses_event_time = close_policy != BatchClosePolicy.WITH_TRIGGER
    if "batch_no" not in answers.columns:
        trigger_ms = F.unix_millis(F.current_timestamp())
        batch_no = arrival_slot(fold.rule.batch_ms) if uses_event_time else trigger_ms
        answers = answers.withColumn("batch_no", batch_no)
    partials = _parts(answers, key)
    if saved is not None:
        partials = partials.union(_saved_scores_to_partial_batches(saved))
    if uses_event_time:
        timestamped = partials.withColumn(
            "arrived_at", F.timestamp_micros("arrived_us")
        )
        partials = disable_late_row_filter(job.on_arrival_clock(timestamped))
    output_schema = StructType(
        [_PARTIAL_BATCH_SCHEMA["key"], *fold.EMITS, *struct(aside=TEXT)]
    )
    processor = _BucketProcessor(
        fold, close_policy, job.lateness_ms, output_schema.names
    )
    bucket_no = F.pmod(F.xxhash64("key", "aside"), F.lit(job.pinned_state_buckets()))
    emitted = (
        partials.withColumn("bucket_no", bucket_no)
        .groupBy("bucket_no")
        .transformWithStateInPandas(
            processor,
            output_schema,
            "append",
            "eventTime" if uses_event_time else "none",
        )
    )
    # A score that has overflowed to NaN comes back from pandas as null.
    score_columns = [field.name for field in fold.EMITS if field.dataType == DOUBLE]
    emitted = emitted.fillna(math.nan, score_columns).withColumnRenamed("key", key)
    return emitted if "aside" in answers.columns else emitted.drop("aside")


def read_states(spark: SparkSession, query_checkpoint: str) -> DataFrame:
    """Read each `key` and its state as of the last trigger of a query with one fold or aggregate."""
    if (
        spark.read.format("state-metadata").load(query_checkpoint).first()[1]
        == "stateStoreSave"
    ):
        return (
            spark.read.format("statestore")
            .load(query_checkpoint)
            .select("key", "value.*")
        )

    def read_state_variable(name: str) -> DataFrame:
        return (
            spark.read.format("statestore")
            .option("stateVarName", name)
            .load(query_checkpoint)
        )

    idle = read_state_variable("idle").select("user_map_key.key", "user_map_value.*")
    recent = read_state_variable("recent").select(
        F.inline(F.from_json("value.states", ArrayType(idle.schema)))
    )
    return recent.union(idle.join(recent, "key", "left_anti"))


def _parts(answers: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate answers by key and batch within each task, using only the columns present."""
    optional_columns = {
        "mtime": F.col("mtime").alias("last_mtime"),
        "moved_rows": F.col("moved_rows"),
        "aside": F.col("aside"),
    }
    if "topic_names" in answers.columns:
        optional_columns |= {
            name: F.col(name) for name in ("partition_no", "message_id")
        }
        optional_columns["topic_names"] = F.to_json("topic_names").alias("topics")
    rows = answers.select(
        F.col(key).alias("key"),
        "batch_no",
        F.unix_micros("arrived_at").alias("arrived_us"),
        F.lit(1).cast("long").alias("yes_rows"),
        *(
            column
            for name, column in optional_columns.items()
            if name in answers.columns
        ),
    )
    group_keys = [name for name in (*_BATCH_KEYS, "aside") if name in rows.columns]
    order_by = [name for name in _ARRIVAL_ORDER if name in rows.columns]
    aggregations = {
        name: func for name, func in _AGGREGATIONS.items() if name in rows.columns
    }
    return _fill_nulls(pre_aggregate(rows, group_keys, order_by, aggregations))


def _saved_scores_to_partial_batches(saved: DataFrame) -> DataFrame:
    renames = {"event_id": "key", "yes_count": "yes_rows", "score": "saved_score"}
    extra_columns = {
        "batch_no": F.lit(SAVED_BATCH),
        "topics": F.to_json("event_topics"),
    }
    return _fill_nulls(saved.withColumnsRenamed(renames).withColumns(extra_columns))


def _fill_nulls(partials: DataFrame) -> DataFrame:
    """Fill null or missing fields with defaults, as pandas casts integers with nulls to doubles."""

    def column_or_default(field: StructField) -> Column:
        default = F.lit("null" if field.dataType == TEXT else 0).cast(field.dataType)
        return (
            F.coalesce(field.name, default)
            if field.name in partials.columns
            else default
        )

    passthrough = (
        F.col("aside") if "aside" in partials.columns else F.lit(None).cast(TEXT)
    )
    return partials.select(
        *(
            column_or_default(field).alias(field.name)
            for field in _PARTIAL_BATCH_SCHEMA
        ),
        passthrough.alias("aside"),
    )


class BucketStates:
    """Stores a bucket's last-written `RECENT_KEYS` states as one value and the rest in map state."""

    def __init__(self, handle: StatefulProcessorHandle, state_schema: StructType):
        self._idle = handle.getMapState("idle", struct(key=TEXT), state_schema)
        self._stored = handle.getValueState("recent", struct(states=TEXT))
        self._fields = ["key", *state_schema.names]

    def __enter__(self) -> None:
        (states_json,) = self._stored.get() or ("[]",)
        self._recent = {
            key: tuple(state)
            for key, *state in map(dict.values, json.loads(states_json))
        }
        self._has_idle = self._idle.exists()

    def __exit__(self, *_: object) -> None:
        for key in list(self._recent)[:-RECENT_KEYS]:
            self._idle.updateValue((key,), self._recent.pop(key))
        rows = [
            dict(zip(self._fields, (key, *state)))
            for key, state in self._recent.items()
        ]
        self._stored.update((json.dumps(rows),))

    def get(self, key: str) -> tuple | None:
        return self._recent.get(key) or (
            self._idle.getValue((key,)) if self._has_idle else None
        )

    def put(self, key: str, state: tuple) -> None:
        self._recent.pop(key, None)
        self._recent[key] = state

    def remove(self, key: str) -> None:
        self._recent.pop(key, None)
        if self._has_idle:
            self._idle.removeKey((key,))


class _BucketProcessor(StatefulProcessor):
    """Maintains a bucket's per-key state, open batch aggregates, and index of keys by expiry."""

    def __init__(
        self,
        fold: Fold,
        close_policy: BatchClosePolicy,
        lateness_ms: int,
        columns: list[str],
    ):
        self._fold, self._closing = fold, close_policy
        self._lateness_ms = lateness_ms
        self._columns = columns
        self._layout = to_arrow_schema(_PARTIAL_BATCH_SCHEMA)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._states = BucketStates(handle, self._fold.STATE)
        self._open = handle.getListState("open_totals", struct(page=BYTES))
        if isinstance(self._fold, ExpiringFold):
            value_schema = struct(keys=ArrayType(TEXT))
            self._expiring = handle.getMapState(
                "expiring", struct(batch_no=LONG), value_schema
            )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        first_unemitted, first_incomplete = self._horizon(timerValues)
        partials = []
        for pdf in rows:
            is_passthrough = pdf["aside"].notna()
            passthrough = pdf["aside"][is_passthrough].repeat(
                pdf["yes_rows"][is_passthrough]
            )
            null_padding = [None] * (len(self._columns) - 1)
            yield from self._frames([(*null_padding, text) for text in passthrough])
            partials.append(self._moved_up(pdf[~is_passthrough], first_unemitted))
            if self._closing == BatchClosePolicy.PROMPTLY:
                local_watermark_ms = (
                    int(pdf["arrived_us"].max()) // 1000 - self._lateness_ms
                )
                first_incomplete = max(
                    first_incomplete, local_watermark_ms // self._fold.rule.batch_ms
                )
        yield from self._frames(self._advance(partials, first_incomplete))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        _, first_incomplete = self._horizon(timerValues)
        yield from self._frames(self._advance([], first_incomplete))

    def _horizon(self, timer_values: TimerValues) -> tuple[int, float]:
        """Return the first batch that still accepts answers and the first incomplete batch."""
        if self._closing == BatchClosePolicy.WITH_TRIGGER:
            return SAVED_BATCH, math.inf
        # Spark's watermark is 0 until a trigger advances it; until then every batch is open.
        if not (watermark_ms := timer_values.getCurrentWatermarkInMs()):
            return SAVED_BATCH, SAVED_BATCH
        watermark_batch = watermark_ms // self._fold.rule.batch_ms
        return (
            SAVED_BATCH if is_end_of_stream(watermark_ms) else watermark_batch
        ), watermark_batch

    def _moved_up(self, partials: pd.DataFrame, first_unemitted: int) -> pa.RecordBatch:
        columns = {
            name: partials[name].to_numpy() for name in _PARTIAL_BATCH_SCHEMA.names
        }
        is_closed = columns["batch_no"] < first_unemitted
        columns["moved_rows"] = np.where(
            is_closed, columns["yes_rows"], columns["moved_rows"]
        )
        columns["batch_no"] = np.maximum(columns["batch_no"], first_unemitted)
        return pa.record_batch(columns, schema=self._layout)

    def _advance(
        self, partials: list[pa.RecordBatch], first_incomplete: float
    ) -> Iterator[tuple]:
        """Fold the complete batches, persist the open ones, and yield the output rows."""
        complete_totals, open_batch_nos = self._add_up(partials, first_incomplete)
        timer_batch_nos = (open_batch_nos[:1] + 1).tolist()
        with self._states:
            yield from (
                (key, *row, None) for key, row in self._fold_in(complete_totals) if row
            )
            if isinstance(self._fold, ExpiringFold):
                expired = self._expire(
                    set(complete_totals["key"].unique().to_pylist()), first_incomplete
                )
                yield from ((key, *row, None) for key, row in expired if row)
                timer_batch_nos += (batch_no for (batch_no,) in self._expiring.keys())
        self._wake_up_at(min(timer_batch_nos, default=None))

    def _add_up(
        self, partials: list[pa.RecordBatch], first_incomplete: float
    ) -> tuple[pa.Table, np.ndarray]:
        """Merge partials into state; return complete batch totals and sorted open batch numbers."""
        buffers = (pa.py_buffer(page) for (page,) in self._open.get())
        stored_partials = [
            pa.ipc.read_record_batch(page, self._layout) for page in buffers
        ]
        totals = pa.Table.from_batches(stored_partials + partials, self._layout)
        totals = reduce_by_key(totals, _BATCH_KEYS, _ARRIVAL_ORDER, _AGGREGATIONS)
        batch_nos = totals["batch_no"].to_numpy()
        is_open = batch_nos >= first_incomplete
        if is_open.any():
            pages = totals.filter(is_open).to_batches(PAGE_ROWS)
            self._open.put([(page.serialize().to_pybytes(),) for page in pages])
        elif stored_partials:
            self._open.clear()
        return totals.filter(~is_open), np.unique(batch_nos[is_open])

    def _fold_in(self, totals: pa.Table) -> Iterator[tuple]:
        """Fold each key's batches in order, yielding the key and output row for every step.

        The totals are converted to Python objects one page at a time.
        """
        pages = totals.sort_by(
            [(name, "ascending") for name in _BATCH_KEYS]
        ).to_batches(PAGE_ROWS)
        rows = chain.from_iterable(
            zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in page.columns
                )
            )
            for page in pages
        )
        for key, key_rows in groupby(rows, itemgetter(0)):
            state = self._states.get(key)
            for _, batch_no, *batch in key_rows:
                state, row = self._fold.step(state, batch_no, Batch(*batch))
                yield key, row
            self._states.put(key, state)

    def _expire(self, updated_keys: set[str], current_batch: float) -> list[tuple]:
        """Evict expired states and index the remaining `updated_keys` by expiry batch."""
        fold = self._fold
        candidate_keys = set(updated_keys)
        keys_by_expiry = defaultdict(list)
        for expiry in [
            expiry for expiry in self._expiring.keys() if expiry[0] <= current_batch
        ]:
            candidate_keys.update(*self._expiring.getValue(expiry))
            self._expiring.removeKey(expiry)
        emitted = []
        for key in candidate_keys:
            state = self._states.get(key)
            if state and fold.expiry_batch(state) <= current_batch:
                emitted.append((key, fold.on_expiry(state)))
                self._states.remove(key)
            elif key in updated_keys:
                keys_by_expiry[(fold.expiry_batch(state),)].append(key)
        for expiry, keys in keys_by_expiry.items():
            (existing_keys,) = self._expiring.getValue(expiry) or ([],)
            self._expiring.updateValue(expiry, ([*existing_keys, *keys],))
        return emitted

    def _wake_up_at(self, batch_no: int | None) -> None:
        """Replace all timers with one that fires when the watermark reaches the batch's start."""
        if self._closing != BatchClosePolicy.WITH_TRIGGER:
            for timer_ms in list(self._handle.listTimers()):
                self._handle.deleteTimer(timer_ms)
            if batch_no is not None:
                self._handle.registerTimer(max(batch_no * self._fold.rule.batch_ms, 1))

    def _frames(self, rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
        for page in batched(rows, PAGE_ROWS):
            yield pd.DataFrame(list(page), columns=self._columns)
