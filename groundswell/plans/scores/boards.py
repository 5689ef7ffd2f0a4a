"""Leaderboards of trending events and topics."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import all_not_null
from groundswell.operators.ranking import score_ordering, top
from groundswell.operators.scoring import (
    compute_latest_scores,
    max_scorable_mtime,
    rank_top_topics,
    with_heat,
)
from groundswell.sources.replay import replay_answers
from groundswell.sources.tables import load_answers
from groundswell.streaming.boards import (
    LEADERBOARD_SIZE,
    publish_top_events,
    publish_top_topics,
)

_SCORING_COLUMNS = ("response", "mtime", "event_id")


def trending_events_stream(
    spark: SparkSession,
    data_dir: str,
    size: int = LEADERBOARD_SIZE,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish the top trending events for each batch.

    Returns one row per batch and rank (`place`), considering only events updated in that batch.
    Events are ranked by `heat`, their score decayed to the start of the batch.
    """
    with replay_answers(spark, data_dir, "top-events", *_SCORING_COLUMNS) as replay:
        leaderboards = publish_top_events(
            replay.stream, replay.folder("boards"), replay.job, size, rule
        )
        replay.play()
    return leaderboards.read()


def trending_topics_stream(
    spark: SparkSession,
    data_dir: str,
    size: int = LEADERBOARD_SIZE,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish the top trending topics for each batch, based on their events' scores.

    Returns one row per batch and rank (`place`). A topic's score is the total heat of its events in
    the batch. An event's topics come from its first answer in that batch.
    """
    with replay_answers(
        spark, data_dir, "top-topics", *_SCORING_COLUMNS, "topic_names"
    ) as replay:
        leaderboards = publish_top_topics(
            replay.stream, replay.folder("boards"), replay.job, size, rule
        )
        replay.play()
    return leaderboards.read()


def current_top_events(
    spark: SparkSession, data_dir: str, size: int = 100, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Rank all events by their score decayed to the time of the latest answer.

    Returns one row per rank (`place`). Events whose score has overflowed are excluded.
    """
    events = _compute_current_event_heat(
        load_answers(spark, data_dir), rule
    ).selectExpr("event_id", "heat AS current_score", "last_mtime", "yes_count")
    return top(events, size, [], score_ordering("current_score", "event_id"))


def country_top_topics(
    spark: SparkSession,
    data_dir: str,
    size: int = LEADERBOARD_SIZE,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Rank each country's topics by the total heat of their events as of the latest answer.

    Returns one row per country and rank (`place`). An event's country and topics come from the
    first answer in its latest batch.
    """
    events = _compute_current_event_heat(
        load_answers(spark, data_dir), rule, "group_country", "topic_names"
    )
    return rank_top_topics(
        events.filter(all_not_null("group_country")), "group_country", size
    )


def _compute_current_event_heat(
    answers: DataFrame, rule: ScoreRule, *extra_cols: str
) -> DataFrame:
    return with_heat(
        compute_latest_scores(answers, *extra_cols, rule=rule),
        max_scorable_mtime(answers),
        rule,
    )
