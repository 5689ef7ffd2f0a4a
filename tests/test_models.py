"""Check that models beat simple baselines on held-out data and give valid output on edge cases."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from groundswell.functions.geo import EARTH_RADIUS_KM
from groundswell.learning.neighbours import BUCKET_SIZE
from groundswell.learning.tagging import train_topic_model, suggest_topics
from groundswell.plans.audience.groups import recommend_groups
from groundswell.plans.events.models import (
    detect_coordinated_boosts,
    forecast_event_demand,
    predict_cancellations,
)
from groundswell.plans.places.hotspots import venue_hotspots
from groundswell.plans.sql import ANSWERS_CTES
from groundswell.plans.topics.models import suggest_missing_topics, topic_embeddings
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.jobs import parametrize_jobs
from tests.support.samples import make_answer, write_tables

MODELS = [
    forecast_event_demand,
    predict_cancellations,
    detect_coordinated_boosts,
    recommend_groups,
    venue_hotspots,
    suggest_missing_topics,
    topic_embeddings,
]


def select(data_dir, query):
    return run_sql(data_dir, f"WITH {ANSWERS_CTES} {query}")


def select_columns(columns, rows):
    return [{name: row[name] for name in columns} for row in rows]


def to_cartesian(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    unit_xyz = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_KM * np.column_stack(unit_xyz)


@pytest.fixture(scope="module")
def scant_dir(tmp_path_factory):
    venue = {"venue_id": 1, "lat": 1.0, "lon": 2.0}
    rows = [
        make_answer(n, n * 1_700_000, topics=["a"], venue=venue, member_id=1)
        for n in range(4)
    ]
    return write_tables(tmp_path_factory.mktemp("scant"), rsvps=rows)


@parametrize_jobs(*MODELS, on=["empty", "scant"])
def test_handles_empty_and_minimal_input(result, tables):
    assert len(result) <= {"empty": 0, "scant": 4}[tables]


@parametrize_jobs(forecast_event_demand, on=["shared", "awkward", "large"])
def test_forecast_covers_holdout_window_and_beats_naive_baseline(result, data_dir):
    expected = select(
        data_dir,
        """, counts AS (
               SELECT event_id, batch_no // 6 AS minute_no, count(*) AS n FROM yes
               WHERE event_id IS NOT NULL GROUP BY ALL)
           SELECT c.event_id, make_timestamp(c.minute_no * 60000000) AS minute_start,
                  c.n AS yes_rows, coalesce(f.n, 0) AS next_rows
           FROM counts c LEFT JOIN counts f
             ON f.event_id = c.event_id AND f.minute_no = c.minute_no + 1
           WHERE (SELECT max(batch_no) // 6 FROM answers) - c.minute_no BETWEEN 1 AND 30""",
    )
    assert_same_rows(select_columns(expected[0], result), expected)
    pdf = pd.DataFrame(result)
    assert pdf.forecast.between(0, 1e9).all()
    if len(pdf) >= 500:
        errors = pdf.forecast - pdf.next_rows
        assert errors.abs().mean() <= 0.8 * (pdf.yes_rows - pdf.next_rows).abs().mean()
        assert (errors**2).mean() < (pdf.next_rows**2).mean()


def test_forecast_does_not_leak_future_data(spark, tmp_path_factory):
    rng = Random(1)
    rows = [make_answer(n, rng.randrange(3_600_000), str(n % 5)) for n in range(600)]
    spike_rows = [make_answer(1000 + n, 3_000_000 + n, "0") for n in range(200)]
    before_df, after_df = (
        forecast_event_demand(
            spark, write_tables(tmp_path_factory.mktemp("forecast"), rsvps=rsvps)
        )
        .where(f"unix_millis(minute_start) < {spike_rows[0]['mtime']}")
        .drop("next_rows")
        for rsvps in (rows, rows + spike_rows)
    )
    assert_same_rows(after_df, before_df)


@parametrize_jobs(predict_cancellations)
def test_cancellations_are_labelled(result, data_dir):
    expected = select(
        data_dir,
        """SELECT rsvp_id, rsvp_id % 5 = 0 AS is_test, coalesce(
                      max(mtime) FILTER (response = 'no') > min(mtime) FILTER (response = 'yes'),
                      false
                  ) AS cancelled
           FROM answers WHERE rsvp_id IS NOT NULL AND mtime IS NOT NULL
           GROUP BY rsvp_id HAVING bool_or(response = 'yes')""",
    )
    assert all(0 <= row.pop("cancel_chance") <= 1 for row in result)
    assert_same_rows(result, expected)


@parametrize_jobs(predict_cancellations, on=["large"])
def test_cancellation_model_meets_holdout_auc_threshold(result):
    holdout_pdf = pd.DataFrame(result).query("is_test")
    positive_ranks = holdout_pdf.cancel_chance.rank()[holdout_pdf.cancelled]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(holdout_pdf) - len(positive_ranks)
    )
    assert auc >= 0.65


def test_cancellation_probability_does_not_leak_future_data(spark, tmp_path_factory):
    rng = Random(6)
    rows = [
        make_answer(n, rng.randrange(3_600_000), group_id=n % 4) for n in range(400)
    ]
    rows += [
        row | {"response": "no", "mtime": row["mtime"] + 1}
        for row in rows[::4] + rows[1::9]
    ]
    holdout_row = make_answer(1000, 3_700_000, group_id=1)
    future_rows = [
        make_answer(2000 + n, 3_700_001, response="no", rsvp_id=1000 + n)
        for n in range(50)
    ]
    future_rows.append(make_answer(3000, 3_700_002, rsvp_id=1000, guests=5, group_id=0))
    before, after = (
        predict_cancellations(
            spark, write_tables(tmp_path_factory.mktemp("chance"), rsvps=rsvps)
        )
        .where("rsvp_id = 1000")
        .first()
        for rsvps in ([*rows, holdout_row], [*rows, holdout_row, *future_rows])
    )
    assert after.cancelled and after.cancel_chance == pytest.approx(
        before.cancel_chance
    )


def split_memberships(data_dir):
    """Split each member's groups into training and holdout sets, holding out the last 30 minutes."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in select(
        data_dir,
        """SELECT member_id, group_id, epoch_us(arrived_at) + 1800000000
                      < (SELECT max(epoch_us(arrived_at)) FROM answers) AS is_training
           FROM yes WHERE member_id IS NOT NULL AND group_id IS NOT NULL""",
    ):
        (train if row["is_training"] else holdout)[row["member_id"]].add(
            row["group_id"]
        )
    return train, holdout


def collect_recommendations(result):
    recs = defaultdict(list)
    for row in sorted(result, key=lambda row: row["place"]):
        recs[row["member_id"]].append(row)
    return recs


@parametrize_jobs(recommend_groups)
def test_every_member_is_recommended_new_groups(result, data_dir):
    train, _ = split_memberships(data_dir)
    all_groups = set().union(*train.values())
    recs = collect_recommendations(result)
    assert recs.keys() <= train.keys()
    for member_id, member_groups in train.items():
        rows, expected_count = recs[member_id], min(5, len(all_groups - member_groups))
        assert [row["place"] for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row["group_id"] for row in rows} & (all_groups - member_groups))
            == expected_count
        )
        assert rows == sorted(rows, key=lambda row: -row["affinity"])


@parametrize_jobs(recommend_groups, on=["shared", "large"])
def test_recommendations_beat_popularity_baseline(result, data_dir):
    (train, holdout), recs = split_memberships(data_dir), collect_recommendations(
        result
    )
    group_sizes = Counter(
        group_id for member_groups in train.values() for group_id in member_groups
    )
    popular = sorted(
        group_sizes, key=lambda group_id: (-group_sizes[group_id], group_id)
    )
    hits = sum(any(row["group_id"] in holdout[m] for row in recs[m]) for m in train)
    baseline = sum(
        bool(holdout[m] & {*[g for g in popular if g not in train[m]][:5]})
        for m in train
    )
    assert hits >= 1.5 * baseline


@parametrize_jobs(venue_hotspots)
def test_hotspot_clustering_converges(result, data_dir):
    expected = select(
        data_dir,
        """SELECT venue.venue_id, arg_max(venue.lat, (arrived_at, message_id)) AS lat,
                  arg_max(venue.lon, (arrived_at, message_id)) AS lon, count(*) AS yes_rows
           FROM rsvps WHERE response = 'yes' AND venue.venue_id IS NOT NULL AND abs(venue.lat) <= 90
             AND abs(venue.lon) <= 180 AND (venue.lat != 0 OR venue.lon != 0) GROUP BY ALL""",
    )
    assert_same_rows(select_columns(expected[0], result), expected)
    venues_pdf = pd.DataFrame(result)
    num_clusters = min(20, len(venues_pdf.drop_duplicates(["lat", "lon"])))
    assert set(venues_pdf.hotspot_no) == set(range(1, num_clusters + 1))
    points = to_cartesian(venues_pdf.lat, venues_pdf.lon)
    centroids = to_cartesian(venues_pdf.centre_lat, venues_pdf.centre_lon)
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert (distances.diagonal() <= distances.min(axis=1) + 0.001).all()
    for indices in venues_pdf.groupby("hotspot_no").indices.values():
        weighted_sum = venues_pdf.yes_rows.to_numpy()[indices] @ points[indices]
        assert (
            np.linalg.norm(
                weighted_sum * EARTH_RADIUS_KM / np.linalg.norm(weighted_sum)
                - centroids[indices[0]]
            )
            < 6
        )


def test_hotspots_separate_regions_with_skewed_weights(spark, tmp_path):
    rng, rows = Random(2), []
    for region in range(20):
        for venue_id in range(10 * region, 10 * region + 5):
            lat = 7.0 * region - 70 + rng.random() / 10
            lon = 179.95 - 17 * region + rng.random() / 10
            venue = {"venue_id": venue_id, "lat": lat, "lon": (lon + 180) % 360 - 180}
            rows += [
                make_answer(len(rows) + n, 0, venue=venue)
                for n in range(100 if region < 2 else 1)
            ]
    venues = venue_hotspots(spark, write_tables(tmp_path, rsvps=rows)).collect()
    assert len({(row.venue_id // 10, row.hotspot_no) for row in venues}) == 20


def load_events_by_id(data_dir):
    events = select(
        data_dir,
        """SELECT event_id, coalesce(topic_set, []) AS own,
                  coalesce(len(own) > 0 AND group_id % 5 = 0, false) AS is_test
           FROM answers WHERE event_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival DESC) = 1""",
    )
    return {event["event_id"]: event for event in events}


@parametrize_jobs(suggest_missing_topics)
def test_untagged_and_holdout_events_get_three_suggestions(result, data_dir):
    events = load_events_by_id(data_dir)
    train_topics = {
        topic
        for event in events.values()
        if not event["is_test"]
        for topic in event["own"]
    }
    assert len({(row["event_id"], row["topic"]) for row in result}) == len(result)
    assert {row.pop("topic") for row in result} <= train_topics
    expected = [
        {"event_id": event_id, "place": rank, "is_test": event["is_test"]}
        for event_id, event in events.items()
        if event["is_test"] or not event["own"]
        for rank in (1, 2, 3)
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(suggest_missing_topics, on=["large"])
def test_suggestions_beat_most_frequent_topics_baseline(result, data_dir):
    events = load_events_by_id(data_dir)
    counts = Counter(
        t for event in events.values() if not event["is_test"] for t in event["own"]
    )
    top_topics = {topic for topic, _ in counts.most_common(3)}
    baseline = sum(
        len(top_topics & {*e["own"]}) for e in events.values() if e["is_test"]
    )
    hits = sum(row["topic"] in events[row["event_id"]]["own"] for row in result)
    assert hits >= 2 * baseline


def test_topic_ranked_low_per_word_can_rank_first_overall(spark):
    words = [f"word{n}" for n in range(6)]
    train_rows = [
        (word, [f"{word} {n}" for n in range(12)] + ["shared"] * (i < 18))
        for word in words
        for i in range(20)
    ]
    train_rows += [("", [f"usual {n % 3}"]) for n in range(400)]
    model = train_topic_model(
        spark.createDataFrame(train_rows, ["event_name", "topics"])
    )
    events_df = spark.createDataFrame(
        [(1, " ".join(words)), (2, "unknown")], ["event_id", "event_name"]
    )
    suggestions_df = suggest_topics(events_df, model, size=1)
    assert sorted(suggestions_df.collect()) == [(1, 1, "shared"), (2, 1, "usual 0")]


@parametrize_jobs(topic_embeddings)
def test_every_group_topic_has_a_normalized_embedding(result, data_dir):
    topics_query = "SELECT DISTINCT unnest(topic_set) AS topic FROM answers WHERE group_id IS NOT NULL"
    assert_same_rows(select_columns(["topic"], result), select(data_dir, topics_query))
    assert np.allclose(np.linalg.norm([row["embedding"] for row in result], axis=1), 1)


@parametrize_jobs(detect_coordinated_boosts)
def test_boost_detection_scores_every_event_with_scorable_rsvps(result, data_dir):
    events_query = "SELECT DISTINCT event_id FROM scorable WHERE member_id IS NOT NULL"
    assert_same_rows(
        select_columns(["event_id"], result), select(data_dir, events_query)
    )
    assert all(0 <= row["suspect_score"] <= row["added_score"] for row in result)


@parametrize_jobs(topic_embeddings, on=["large"])
def test_related_topics_meet_nearest_neighbour_recall_threshold(result):
    vectors = np.array([row["embedding"] for row in result])
    similarities = vectors @ vectors.T
    topic_index = {row["topic"]: n for n, row in enumerate(result)}
    np.fill_diagonal(similarities, -2)
    fifth_best = np.sort(similarities)[:, -5]
    related_topics = [row["related_topics"].split("|") for row in result]
    hits = [
        similarities[i, topic_index[neighbour]] >= fifth_best[i] - 1e-8
        for i, neighbours in enumerate(related_topics)
        for neighbour in neighbours
        if len(neighbours) == 5
    ]
    assert len(hits) > 4 * len(result) > 4 * BUCKET_SIZE and np.mean(hits) >= 0.95


def test_embeddings_relate_topics_linked_only_by_shared_members(spark, tmp_path):
    rng, rows = Random(3), []
    for member_id in range(400):
        for topic_no in rng.sample(range(20), 4):
            group_id = member_id % 5 * 100 + topic_no
            topics = [f"theme {member_id % 5} topic {topic_no}"]
            rows.append(
                make_answer(
                    len(rows), 0, member_id=member_id, group_id=group_id, topics=topics
                )
            )
    topics = collect_rows(topic_embeddings(spark, write_tables(tmp_path, rsvps=rows)))
    vectors = np.array([row["embedding"] for row in topics])
    assert len(topics) == 100 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    same_theme_count = 0
    for i, (row, similarities) in enumerate(zip(topics, vectors @ vectors.T)):
        ranked_indices = np.argsort(-similarities)
        neighbours = [topics[j]["topic"] for j in ranked_indices if j != i][:5]
        assert row["related_topics"].split("|") == neighbours
        same_theme_count += sum(
            neighbour[:7] == row["topic"][:7] for neighbour in neighbours
        )
    assert same_theme_count >= 0.95 * 5 * len(topics)


def test_flags_coordinated_bursts_but_not_organic_ones(spark, tmp_path):
    # The accounts and their identifiers are synthetic test data.
    rng, rows = Random(4), []

    def add_burst(event_id, minute, member_ids, **overrides):
        for member_id in member_ids:
            arrival_ms = minute * 60_000 + rng.randrange(60_000)
            rows.append(
                make_answer(
                    len(rows), arrival_ms, event_id, member_id=member_id, **overrides
                )
            )

    for event_no in range(300):
        attendees = rng.sample(range(3000), rng.choice([1, 3, 25]))
        add_burst(f"natural {event_no}", event_no % 60, attendees)
    add_burst("viral", 7, rng.sample(range(3000), 200))
    add_burst("puppets", 20, range(5000, 5012), twitter="one person")
    add_burst("ring a", 30, range(6000, 6015))
    add_burst("ring b", 45, range(6000, 6015))
    boosts_df = detect_coordinated_boosts(spark, write_tables(tmp_path, rsvps=rows))
    flagged = boosts_df.where("is_flagged").collect()
    assert {row.event_id: (row.sign, row.suspect_score) for row in flagged} == {
        "puppets": ("linked", 6.0),
        "ring a": ("lockstep", 7.5),
        "ring b": ("lockstep", 7.5),
    }


def test_detects_collusion_rings_despite_organic_activity(spark, tmp_path):
    # The accounts are synthetic test data.
    rng = Random(5)
    attendees_by_event = {
        f"natural {n}": rng.sample(range(3000), rng.choice([1, 3, 25]))
        for n in range(300)
    }
    organic_attendee_lists = list(attendees_by_event.values())
    for ring in range(10):
        accounts = range(5000 + 15 * ring, 5015 + 15 * ring)
        for member_id in accounts:
            for attendees in rng.sample(organic_attendee_lists, 10):
                attendees.append(member_id)
        attendees_by_event |= {f"staged {ring} {n}": accounts for n in range(2)}
    rsvps = [
        (n, event_id, m)
        for n, (event_id, attendees) in enumerate(attendees_by_event.items())
        for m in attendees
    ]
    rows = [
        make_answer(i, n % 60 * 60_000, e, member_id=m)
        for i, (n, e, m) in enumerate(rsvps)
    ]
    boosts_df = detect_coordinated_boosts(spark, write_tables(tmp_path, rsvps=rows))
    flagged = {row.event_id for row in boosts_df.where("is_flagged").collect()}
    assert flagged == {
        event_id for event_id in attendees_by_event if event_id.startswith("staged")
    }
