"""Machine learning jobs for topic suggestions and topic embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.functions.records import (
    arrival_order,
    explode_topics,
    all_not_null,
    is_yes,
    join_names,
    topic_set,
)
from groundswell.learning.embeddings import embed_topics, find_nearest_topics
from groundswell.learning.tagging import train_topic_model, suggest_topics
from groundswell.sources.tables import load_answers
from groundswell.storage import materialize


def suggest_missing_topics(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Suggest topics for untagged events and for a holdout set drawn from every fifth group.

    Untagged events are missing from all topic trends. The event name is the model's only input.
    Returns one row per event and rank (`place`); rows flagged `is_test` are for evaluation.
    """
    event_attributes = F.struct("event_name", "group_id", "topic_names")
    events_df = materialize(
        load_answers(spark, data_dir)
        .filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(F.max_by(event_attributes, arrival_order()).alias("latest"))
        .select("event_id", "latest.*")
        .withColumn("topics", topic_set())
        .withColumn("has_topics", F.expr("coalesce(array_size(topics) > 0, false)"))
        .withColumn("is_test", F.expr("has_topics AND group_id % 5 <=> 0"))
    )
    model = train_topic_model(events_df.filter("has_topics AND NOT is_test"))
    inference_df = events_df.filter("is_test OR NOT has_topics")
    suggestions_df = suggest_topics(inference_df, model, size)
    return suggestions_df.join(inference_df.select("event_id", "is_test"), "event_id")


def topic_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each topic and list its five nearest neighbours.

    Returns one row per topic listed by a group. Vectors have unit length, so the dot product equals
    cosine similarity. The nearest-neighbour search is exact and considers all topics.
    """
    rsvps_df = load_answers(spark, data_dir)
    embeddings_df = materialize(embed_topics(rsvps_df))
    counts_df = (
        rsvps_df.select("response", explode_topics())
        .groupBy("topic")
        .agg(F.count_if(is_yes()).alias("yes_rows"))
    )
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("place", "related")))[
        "related"
    ]
    neighbours_df = (
        find_nearest_topics(embeddings_df)
        .groupBy("topic")
        .agg(join_names(sorted_neighbours).alias("related_topics"))
    )
    return counts_df.join(embeddings_df, "topic").join(neighbours_df, "topic", "left")
