"""Repair a stored score history with answers recovered from quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import all_not_null
from groundswell.operators.answers import to_answers
from groundswell.operators.decoding import decode_json, recover_answers
from groundswell.operators.scoring import (
    event_history_window,
    roll_up,
    compute_score_history,
)
from groundswell.sinks.tables import (
    UpsertTable,
    latest_increment_merge,
    resolve_output_folder,
    write_once,
)
from groundswell.sources.tables import load_for_decoding
from groundswell.storage import SharedPath, materialize

_ORIGINAL, _REPAIR = 0, 1
_BATCH_KEYS = ["event_id", "batch_no"]
_STORED_COLUMNS = [
    *_BATCH_KEYS,
    "score",
    "last_mtime",
    "yes_count",
    "old_score",
    "outcome",
    "yes_rows",
]


def score_history_repair(
    spark: SparkSession,
    data_dir: str,
    rule: ScoreRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Store the feed's score history, then repair it with answers recovered from rejected lines.

    Only events with a recovered answer are rescored, and their rows are replaced in a single
    upsert. Reruns with the same `output` are idempotent. Returns one row per event and batch.
    `old_score` is the score before the repair, and `outcome` is 'inserted', 'updated' or 'kept'.
    """
    root = SharedPath(spark, resolve_output_folder(spark, output, "history-repair"))
    history = UpsertTable(
        spark, (root / "history").address, latest_increment_merge("event_id")
    )
    quarantine_path = root / "quarantine"
    if not history.exists():
        lines = to_answers(
            decode_json(load_for_decoding(spark, data_dir, "feed_lines"))
        )
        quarantine_columns = [
            "line_id",
            "arrived_at",
            "reason",
            F.when(all_not_null("reason"), lines.body).alias("body"),
        ]
        lines = materialize(
            lines.select(*quarantine_columns, "event_id", "response", "mtime")
        )
        write_once(
            lines.filter(all_not_null("reason")).drop("event_id", "response", "mtime"),
            quarantine_path,
        )
        scores = compute_score_history(roll_up(lines, rule=rule), rule)
        audit_defaults = {"old_score": F.col("score"), "outcome": F.lit("kept")}
        history.upsert(
            _ORIGINAL, scores.withColumns(audit_defaults).select(*_STORED_COLUMNS)
        )
    if not history.has_applied(_REPAIR):
        answers = recover_answers(spark.read.parquet(quarantine_path.address))
        recovered = materialize(roll_up(answers, rule=rule))
        stored = history.read(recovered.select("event_id").distinct())
        history.upsert(_REPAIR, _rescored(stored, recovered, rule))
    return history.read().drop("yes_rows")


def _rescored(stored: DataFrame, recovered: DataFrame, rule: ScoreRule) -> DataFrame:
    batches = (
        stored.unionByName(recovered, allowMissingColumns=True)
        .groupBy(*_BATCH_KEYS)
        .agg(
            F.sum("yes_rows").alias("yes_rows"),
            F.max("last_mtime").alias("last_mtime"),
            F.max("old_score").alias("old_score"),
            F.bool_or(~all_not_null("outcome")).alias("has_recovered"),
        )
    )
    is_changed = F.bool_or("has_recovered").over(event_history_window())
    outcome = (
        F.when(~all_not_null("old_score"), "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
    )
    return compute_score_history(batches.withColumn("outcome", outcome), rule).select(
        *_STORED_COLUMNS
    )
