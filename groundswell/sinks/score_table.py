"""Current scores table, updated incrementally from answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import is_scorable
from groundswell.functions.times import arrival_slot
from groundswell.operators.scoring import (
    event_history_window,
    roll_up,
    compute_score_history,
)
from groundswell.sinks.ledger import IncrementLog
from groundswell.sinks.tables import (
    FIRST_INCREMENT,
    UpsertTable,
    latest_increment_merge,
)
from groundswell.storage import materialize

_SCORE_TYPE = "struct<score: double, last_mtime: bigint, yes_count: bigint>"
_BATCH_TYPE = "struct<batch_no: bigint, yes_rows: bigint>"


class ScoreTable:
    """One row per event, with its score and its `outcome`: 'kept', 'inserted' or 'updated'.

    An increment may end mid-batch, so each row also stores its `last_batch` and the score `before`
    it. This lets the batch be recomputed when more of its rows arrive. If an event receives a late
    answer for an earlier batch, it is rescored from its initial `saved` score.
    """

    def __init__(self, spark: SparkSession, path: str, rule: ScoreRule = DEFAULT_RULE):
        self._table = UpsertTable(
            spark, path, latest_increment_merge("event_id"), keys=["event_id"]
        )
        self._ledger = IncrementLog(spark, f"{path}/input")
        self._rule = rule

    def create(self, saved_scores: DataFrame) -> None:
        """Initialize the table from a previous run's scores. No-op if the table exists."""
        df = saved_scores.selectExpr(
            "event_id",
            "event_topics",
            "score",
            "last_mtime",
            "yes_count",
            "'kept' AS outcome",
            f"CAST(NULL AS {_BATCH_TYPE}) AS last_batch",
            f"CAST(struct(score, last_mtime, yes_count) AS {_SCORE_TYPE}) AS before",
        )
        self._table.upsert(FIRST_INCREMENT, df.withColumn("saved", F.col("before")))

    def catch_up(self, answers: DataFrame) -> None:
        """Apply all answers not processed by a previous run, regardless of arrival time."""
        columns = [
            "message_id",
            "arrived_at",
            "event_id",
            "response",
            "mtime",
            "topic_names",
        ]
        df = answers.filter(is_scorable()).select(*columns)
        is_first_run = self._ledger.is_empty()
        for increment_no, increment in self._ledger.increments(
            df, self._table.last_increment()
        ):
            self.upsert(
                increment_no,
                increment,
                None if is_first_run else self._ledger.before(increment_no),
            )

    def upsert(
        self,
        increment_no: int,
        answers: DataFrame,
        prior_answers: DataFrame | None = None,
    ) -> None:
        """Upsert an increment. Increment numbers must increase; each is applied at most once.

        Without `prior_answers` (those already applied), increments must be in arrival order.
        """
        state = materialize(self._table.read(answers.select("event_id").distinct()))
        if prior_answers is not None:
            state, answers = _reset_events_with_late_answers(
                state, answers, prior_answers, self._rule
            )
        batches = roll_up(answers, "topic_names", rule=self._rule)
        history = compute_score_history(
            _build_resumed_rollup(state, batches), self._rule
        )
        previous = F.lag(F.struct("score", "last_mtime", "yes_count")).over(
            event_history_window()
        )
        latest = history.withColumn("before", previous).filter("is_last")
        updates = latest.join(
            state.select("event_id", "saved"), "event_id", "left"
        ).selectExpr(
            "event_id",
            "topic_names AS event_topics",
            "score",
            "last_mtime",
            "yes_count",
            "nvl2(saved, 'updated', 'inserted') AS outcome",
            "struct(batch_no, yes_rows) AS last_batch",
            "before",
            "saved",
        )
        self._table.upsert(increment_no, updates)

    def read(self) -> DataFrame:
        return self._table.read().drop("last_batch", "before", "saved")


def _reset_events_with_late_answers(
    state: DataFrame, answers: DataFrame, prior_answers: DataFrame, rule: ScoreRule
) -> tuple[DataFrame, DataFrame]:
    """Reset events with late answers to their initial state and add back their prior answers."""
    first_batches = answers.groupBy("event_id").agg(
        F.min(arrival_slot(rule.batch_ms)).alias("first_batch")
    )
    has_late_answers = F.col("first_batch") <= F.col("last_batch.batch_no")
    joined = state.join(first_batches, "event_id")
    reset_columns = {
        "before": F.when(has_late_answers, F.col("saved")).otherwise(F.col("before")),
        "last_batch": F.when(~has_late_answers, F.col("last_batch")),
    }
    answers_to_replay = prior_answers.join(
        joined.filter(has_late_answers), "event_id", "left_semi"
    )
    return joined.withColumns(reset_columns), answers.unionByName(answers_to_replay)


def _build_resumed_rollup(state: DataFrame, batches: DataFrame) -> DataFrame:
    """Build a rollup of each event's baseline score (null `batch_no`) and all later batches."""
    baseline = state.filter("before IS NOT NULL").selectExpr(
        "event_id",
        "before.score AS saved_score",
        "before.last_mtime",
        "before.yes_count AS yes_rows",
    )
    last_batches = state.filter("last_batch IS NOT NULL").selectExpr(
        "event_id",
        "last_batch.*",
        "last_mtime",
        "event_topics AS topic_names",
        "false AS is_new",
    )
    merged = (
        last_batches.unionByName(batches.withColumn("is_new", F.lit(True)))
        .groupBy("event_id", "batch_no")
        .agg(
            F.sum("yes_rows").alias("yes_rows"),
            F.max("last_mtime").alias("last_mtime"),
            F.min_by("topic_names", "is_new").alias("topic_names"),
        )
    )
    return merged.unionByName(baseline, allowMissingColumns=True)
