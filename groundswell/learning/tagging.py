"""Suggest topics from the words in an event's name.

Each topic's prior is its share of all events. A word adds evidence for a topic when they co-occur
more often than the prior and sampling noise explain. Words that are common across all topics
therefore contribute nothing, which keeps the model sparse without lossy pruning.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.operators.ranking import top
from groundswell.operators.skew import skew_aware_join
from groundswell.storage import materialize

# Smoothing pseudo-count that discounts rare words: extra occurrences assumed without the topic.
PRIOR_EVENTS = 3
# Counts up to this many standard deviations above the expected count are treated as noise.
SIGNIFICANCE_STD_DEVS = 2


class TopicModel(NamedTuple):
    """Topic priors and word-topic evidence.

    Both are squared probabilities, so one highly predictive word outweighs several weak ones.
    """

    priors: DataFrame
    word_topics: DataFrame


def train_topic_model(events: DataFrame) -> TopicModel:
    """Train a model from each event's `event_name` and `topics` array."""
    by_topic = events.select(F.explode("topics").alias("topic")).groupBy("topic")
    priors = materialize(
        by_topic.agg((F.count("*") / max(events.count(), 1)).alias("share"))
    )
    words = events.select("topics", _explode_words())
    by_word_topic = words.select("word", F.explode("topics").alias("topic")).groupBy(
        "word", "topic"
    )
    word_counts = words.groupBy("word").agg(F.count("*").alias("seen"))
    cooccurrences = skew_aware_join(
        skew_aware_join(by_word_topic.count(), word_counts, ["word"], "topic"),
        priors,
        ["topic"],
        "word",
    )
    expected = F.col("seen") * F.col("share")
    # Allow for multiple comparisons: a common word co-occurs with many topics, some by chance.
    noise_threshold = (
        expected + SIGNIFICANCE_STD_DEVS * F.sqrt(expected) + F.log10("seen")
    )
    excess = (F.col("count") - noise_threshold) / (F.col("seen") + PRIOR_EVENTS)
    evidence = cooccurrences.filter(excess > 0).select(
        "word", "topic", (excess**2).alias("evidence")
    )
    return TopicModel(priors.selectExpr("topic", "share * share AS prior"), evidence)


def suggest_topics(events: DataFrame, model: TopicModel, size: int = 3) -> DataFrame:
    """Return the `size` highest-scoring topics for each `event_id`, based on its `event_name`.

    Topics without word evidence rank by prior alone, so only the top `size` by prior are needed as
    fallbacks. They are joined on the empty-string token, which is added to every name.
    """
    top_priors = model.priors.orderBy(F.desc("prior"), "topic").limit(size)
    candidates = model.word_topics.union(top_priors.selectExpr("''", "topic", "0D"))
    topic_evidence = (
        skew_aware_join(
            events.select("event_id", _explode_words()),
            candidates,
            ["word"],
            "event_id",
        )
        .groupBy("event_id", "topic")
        .agg(F.sum("evidence").alias("evidence"))
    )
    order_by = [F.round(F.col("evidence") + F.col("prior"), 12).desc(), "topic"]
    top_topics = top(
        skew_aware_join(topic_evidence, model.priors, ["topic"], "event_id"),
        size,
        ["event_id"],
        order_by,
    )
    return top_topics.select("event_id", "place", "topic")


def _explode_words() -> Column:
    words_sql = (
        r"regexp_extract_all(lower(nvl(event_name, '')), r'[\p{L}\p{M}\p{N}]+', 0)"
    )
    return F.explode(F.expr(f"array_union({words_sql}, array(''))")).alias("word")
