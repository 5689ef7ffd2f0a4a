"""Check that the large-table code paths return the same results as the small-table ones."""

import pytest

from groundswell.plans.archive import upkeep
from groundswell.plans.audience import groups, members
from groundswell.plans.events import streams as event_streams
from groundswell.plans.log import monitoring
from groundswell.plans.places import reports
from groundswell.plans.scores import boards, history, streams
from groundswell.plans.topics import movement, relations
from tests.support.jobs import parametrize_jobs
from tests.test_jobs_against_sql import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@parametrize_jobs(
    relations.topic_centrality,
    relations.topic_pair_affinity,
    groups.group_communities,
    groups.similar_groups_approx,
    members.linked_member_accounts,
    monitoring.consumer_lag,
    reports.nearby_trending_events,
    on=["awkward"],
)
def test_salting_and_tiling_preserve_results(result, job, data_dir):
    assert_matches_sql(result, job, data_dir)


@parametrize_jobs(
    upkeep.dedupe_rsvps_stream,
    event_streams.event_headcount_stream,
    event_streams.event_minute_counts_stream,
    history.trend_table_upsert,
    streams.trend_scores_expiring,
    streams.unique_member_trend_stream,
    boards.trending_topics_stream,
    movement.topic_burst_alerts_stream,
    on=["awkward"],
)
def test_additional_triggers_preserve_results(result, job, data_dir):
    assert_matches_sql(result, job, data_dir)
