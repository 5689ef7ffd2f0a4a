"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import defaultdict

from groundswell.plans.archive.quality import arrival_delay_quantiles
from groundswell.plans.scores.streams import small_state_trends_stream
from groundswell.plans.sql import ANSWERS_CTES
from groundswell.plans.topics.movement import frequent_topics_stream, topic_reach_approx
from groundswell.sources.replay import Replay
from groundswell.sources.tables import load_answers
from groundswell.streaming.frequent import summarise_topics
from tests.support.compare import run_sql
from tests.support.jobs import parametrize_jobs


def query_exact_values(data_dir, query):
    """Run `query` and return a dict of its last column, keyed by a tuple of the other columns."""
    rows = (
        tuple(row.values()) for row in run_sql(data_dir, f"WITH {ANSWERS_CTES} {query}")
    )
    return {row[:-1]: row[-1] for row in rows}


@parametrize_jobs(topic_reach_approx, on=["shared", "awkward", "large"])
def test_topic_reach_is_within_tolerance(result, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT topic, span, count(DISTINCT member_id) FROM (
               SELECT topic, member_id, make_timestamp(epoch_us(arrived_at)) AS utc,
                      unnest(['all', strftime(utc, '%Y-%m-%d %H')]) AS span
               FROM mentions WHERE member_id IS NOT NULL
           ) GROUP BY ALL""",
    )
    estimates = {(r["topic"], r["time_span"]): r["member_estimate"] for r in result}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


@parametrize_jobs(frequent_topics_stream)
def test_frequent_topics_are_reported(result, data_dir):
    exact = query_exact_values(
        data_dir, "SELECT topic, count(*) FROM mentions GROUP BY topic"
    )
    total = sum(exact.values())
    reported = {(row["topic"],): row for row in result}
    assert {
        topic for topic, count in exact.items() if count >= 0.005 * total
    } <= reported.keys()
    for topic, row in reported.items():
        assert row["total_mentions"] == total and exact[topic] >= 0.004 * total
        assert 0 <= exact[topic] - row["row_estimate"] <= 0.001 * total


def test_topic_summary_respects_size_and_error_bounds(spark, shared_dir):
    max_counters = 30
    exact = query_exact_values(
        shared_dir, "SELECT topic, count(*) FROM mentions GROUP BY topic"
    )
    with Replay(load_answers(spark, shared_dir), "summary", least_slices=4) as replay:
        table = summarise_topics(
            replay.stream, replay.folder("summary"), replay.job, max_counters
        )
        replay.play()
    summary = dict(table.read().collect())
    total = summary.pop(None)
    assert total == sum(exact.values()) and 0 < len(summary) <= max_counters < len(
        exact
    )
    for (topic,), count in exact.items():
        assert 0 <= count - summary.get(topic, 0) <= total / (max_counters + 1)


@parametrize_jobs(arrival_delay_quantiles, on=["shared", "awkward", "large"])
def test_delay_quantiles_are_within_rank_error(result, data_dir):
    exact = query_exact_values(
        data_dir,
        """SELECT batch_no // 60 * 600, list_sort(list(epoch_us(arrived_at) // 1000 - mtime))
           FROM answers WHERE mtime IS NOT NULL GROUP BY ALL""",
    )
    assert len(result) == len(exact)
    for row in result:
        delays = exact[(row["window_start"].timestamp(),)]
        size = len(delays)
        assert (row["row_count"], row["min_ms"], row["max_ms"]) == (
            size,
            delays[0],
            delays[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile / 100 - 0.002) * size))
            max_rank = min(size, math.ceil((percentile / 100 + 0.002) * size))
            assert (
                delays[min_rank - 1] <= row[f"p{percentile}_ms"] <= delays[max_rank - 1]
            )


@parametrize_jobs(small_state_trends_stream)
def test_state_eviction_error_is_within_tolerance(result, data_dir):
    counts = query_exact_values(
        data_dir,
        "SELECT event_id, batch_no, count(*) FROM yes WHERE event_id NOT NULL GROUP BY ALL",
    )
    estimates = {(row.pop("event_id"), row.pop("batch_no")): row for row in result}
    assert estimates.keys() == counts.keys()
    history = defaultdict(list)
    for (event_id, batch_no), count in sorted(counts.items()):
        history[event_id].append((batch_no, count))
        exact = sum(
            0.5 * n * 0.5 ** (batch_no - past_batch)
            for past_batch, n in history[event_id]
        )
        yes_count, estimate = estimates[event_id, batch_no].values()
        assert (
            yes_count == count
            and estimate >= 0.5 * count
            and abs(estimate - exact) <= 0.001
        )


@parametrize_jobs(
    topic_reach_approx,
    frequent_topics_stream,
    arrival_delay_quantiles,
    small_state_trends_stream,
    on=["empty"],
)
def test_empty_tables_return_no_rows(result):
    assert result == []
