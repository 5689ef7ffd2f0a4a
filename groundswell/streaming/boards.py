"""Streaming jobs that publish event and topic leaderboards for each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.operators.ranking import score_ordering, top
from groundswell.operators.scoring import rank_top_topics, with_heat
from groundswell.sinks.tables import append_once
from groundswell.streaming.job import OutputFolder, StreamJob
from groundswell.streaming.scoring import event_scores
from groundswell.streaming.state import BatchClosePolicy

LEADERBOARD_SIZE = 10


def publish_top_events(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    size: int = LEADERBOARD_SIZE,
    rule: ScoreRule = DEFAULT_RULE,
) -> OutputFolder:
    """Append the top `size` events by `heat` among those updated in each batch."""

    def rank_events(events: DataFrame) -> DataFrame:
        entries = events.select("batch_no", "event_id", "score", "heat")
        return top(entries, size, ["batch_no"], score_ordering("heat", "event_id"))

    return _publish_leaderboards(
        answers.drop("topic_names"), output, job, rule, rank_events
    )


def publish_top_topics(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    size: int = LEADERBOARD_SIZE,
    rule: ScoreRule = DEFAULT_RULE,
) -> OutputFolder:
    """Append the top `size` topics by `heat` across the events updated in each batch."""
    return _publish_leaderboards(
        answers,
        output,
        job,
        rule,
        lambda events: rank_top_topics(events, "batch_no", size),
    )


def _publish_leaderboards(
    answers: DataFrame,
    output: str,
    job: StreamJob,
    rule: ScoreRule,
    rank_fn: Callable[[DataFrame], DataFrame],
) -> OutputFolder:
    """Rank each closed batch with `rank_fn` and append its leaderboard to `output`.

    A batch closes for all events in the same trigger, so that trigger can rank the complete batch.
    Ranking uses `heat` at the start of the batch, which corrects the inflated scores of a late
    batch. RSVPs read after their batch has closed count toward a later leaderboard; each trigger
    reports them as `moved_rows` in the query progress and the job log.
    """
    moved_rows_metric = F.zeroifnull(F.sum("moved_rows")).alias("moved_rows")
    scores = event_scores(answers, job, rule, BatchClosePolicy.IN_STEP).observe(
        "disorder", moved_rows_metric
    )
    events = with_heat(scores, F.col("batch_no") * rule.batch_ms, rule)
    leaderboards = job.folder_of_parts(output, rank_fn(events).schema)
    job.for_each_trigger(
        "boards",
        events,
        lambda df, trigger_no: append_once(rank_fn(df), output, trigger_no),
    )
    return leaderboards
