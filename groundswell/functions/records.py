"""Column expressions over answers (flattened RSVP records)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_yes() -> Column:
    """Check that the response is exactly 'yes'."""
    return F.col("response") == "yes"


def all_not_null(*col_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def is_scorable() -> Column:
    """Check that an answer is a yes with a non-null `mtime` and `event_id`."""
    return is_yes() & all_not_null("mtime", "event_id")


def unscorable_reason() -> Column:
    """Return the reason a yes answer cannot be scored; null for scorable or non-yes answers."""
    reason = F.when(~all_not_null("mtime"), "missing_mtime").when(
        ~all_not_null("event_id"), "missing_event_id"
    )
    return F.when(is_yes(), reason)


def arrival_order() -> Column:
    """Return a sort key that orders rows by arrival at the consumer."""
    return F.struct("arrived_at", "message_id")


def version_order() -> Column:
    """Return a sort key that orders rows by modification time, breaking ties by arrival."""
    return F.struct("mtime", "arrived_at", "message_id")


def join_names(names: Column | str) -> Column:
    """Concatenate the non-null names in order, separated by '|'; null if the array is null."""
    return F.array_join(names, "|")


def topic_set() -> Column:
    """Return the distinct non-null topic names of an answer; null if the array is null."""
    return F.expr("array_except(topic_names, array(CAST(NULL AS STRING)))")


def explode_topics() -> Column:
    """Explode an answer's distinct topics into one row each, in the column `topic`."""
    return F.explode(topic_set()).alias("topic")
