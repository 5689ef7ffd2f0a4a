"""Compare each job that can be expressed in SQL against its reference query."""

from groundswell.plans.archive import quality, upkeep, views
from groundswell.plans.archive import sql as archive_sql
from groundswell.plans.audience import groups, members
from groundswell.plans.audience import sql as audience_sql
from groundswell.plans.events import sql as events_sql
from groundswell.plans.events import streams as event_streams
from groundswell.plans.log import monitoring
from groundswell.plans.log import sql as log_sql
from groundswell.plans.places import reports
from groundswell.plans.places import sql as places_sql
from groundswell.plans.scores import boards, history, streams, tuning
from groundswell.plans.scores import sql as scores_sql
from groundswell.plans.topics import movement, relations
from groundswell.plans.topics import sql as topics_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.jobs import parametrize_jobs

SQL_BY_JOB = {
    views.timestamp_view: archive_sql.ANSWER_TIMESTAMPS,
    views.yes_short_records: archive_sql.SHORT_RECORDS,
    upkeep.dedupe_rsvps_stream: archive_sql.MESSAGES_WITHOUT_RESENDS,
    upkeep.current_rsvps_upsert: archive_sql.CURRENT_RSVPS,
    upkeep.event_catalog_upsert: archive_sql.EVENT_CATALOG,
    upkeep.group_topic_history: archive_sql.GROUP_TOPIC_VERSIONS,
    quality.record_field_profile: archive_sql.FIELD_PROFILE,
    members.rapid_responders: audience_sql.RAPID_RESPONDERS,
    members.linked_member_accounts: audience_sql.LINKED_ACCOUNTS,
    groups.similar_groups_approx: audience_sql.SIMILAR_GROUPS,
    groups.group_communities: audience_sql.GROUP_COMMUNITIES,
    event_streams.event_headcount_stream: events_sql.HEADCOUNTS,
    event_streams.quick_cancellations_stream: events_sql.QUICK_CANCELLATIONS,
    event_streams.event_minute_counts_stream: events_sql.EVENT_MINUTE_COUNTS,
    event_streams.event_rushes_stream: events_sql.EVENT_RUSHES,
    monitoring.consumer_lag: log_sql.CONSUMER_LAG,
    monitoring.offset_rewind_audit: log_sql.OFFSET_REWINDS,
    reports.nearby_trending_events: places_sql.NEARBY_TOP_EVENTS,
    reports.trend_heat_map: places_sql.HEAT_MAP,
    reports.place_rollup: places_sql.PLACE_TOTALS,
    reports.topic_city_spread: places_sql.TOPIC_CITY_SPREAD,
    history.event_batch_rollup: scores_sql.BATCH_ROLLUP,
    history.trend_scores_backfill: scores_sql.SCORE_HISTORY,
    history.trend_table_upsert: scores_sql.UPSERTED_SCORES,
    history.weighted_mean_rate: scores_sql.WEIGHTED_MEAN_RATES,
    history.event_time_scores: scores_sql.EVENT_TIME_SCORES,
    streams.trend_scores_restart: scores_sql.SCORE_HISTORY,
    streams.trend_scores_clamped: scores_sql.CLAMPED_SCORES,
    streams.trend_warm_start_stream: scores_sql.WARM_STARTED_SCORES,
    streams.trend_state_snapshot: scores_sql.LATEST_SCORES,
    streams.trend_scores_expiring: scores_sql.EVENT_LIVES,
    streams.topic_trend_stream: scores_sql.TOPIC_SCORES,
    streams.unique_member_trend_stream: scores_sql.DISTINCT_MEMBER_SCORES,
    boards.trending_events_stream: scores_sql.TOP_EVENTS_PER_BATCH,
    boards.trending_topics_stream: scores_sql.TOP_TOPICS_PER_BATCH,
    boards.current_top_events: scores_sql.TOP_EVENTS_NOW,
    boards.country_top_topics: scores_sql.TOP_TOPICS_PER_COUNTRY,
    tuning.decay_setting_sweep: scores_sql.SCORES_BY_SETTING,
    tuning.batch_length_sweep: scores_sql.SCORES_BY_BATCH_LENGTH,
    tuning.score_state_growth: scores_sql.STATE_SIZES,
    tuning.trend_board_backtest: scores_sql.BOARD_DEMAND,
    tuning.late_batch_audit: scores_sql.LATE_BATCHES,
    tuning.fit_smoothing_factor: scores_sql.BEST_SMOOTHING_FACTORS,
    movement.trending_spells: topics_sql.TRENDING_SPELLS,
    movement.rising_topics: topics_sql.RISING_TOPICS,
    movement.topic_burst_alerts_stream: topics_sql.TOPIC_BURSTS,
    movement.topic_sliding_counts_stream: topics_sql.TOPIC_SLIDING_COUNTS,
    relations.topic_pair_affinity: topics_sql.TOPIC_PAIR_LIFTS,
    relations.topic_centrality: topics_sql.TOPIC_PAGE_RANKS,
    relations.topic_families: topics_sql.TOPIC_FAMILIES,
    relations.topic_spelling_variants: topics_sql.SPELLING_VARIANTS,
}


def assert_matches_sql(result, job, data_dir):
    rows = [
        {name: value for name, value in row.items() if name != "run_no"}
        for row in result
    ]
    assert_same_rows(rows, run_sql(data_dir, SQL_BY_JOB[job]))


@parametrize_jobs(*SQL_BY_JOB)
def test_result_matches_reference_sql(result, job, data_dir):
    assert result
    assert_matches_sql(result, job, data_dir)


@parametrize_jobs(*SQL_BY_JOB, on=["empty"])
def test_handles_empty_tables(result, job, data_dir):
    assert_matches_sql(result, job, data_dir)


@parametrize_jobs(streams.trend_scores_restart)
def test_stream_emits_before_and_after_restart(result):
    assert {row["run_no"] for row in result} == {1, 2}
