"""DuckDB CTEs and SQL helpers shared by the queries of several jobs."""

ANSWERS_CTES = """
answers AS (
    SELECT message_id, arrived_at, (arrived_at, message_id) AS arrival, rsvp_id, response, guests,
           mtime, floor(epoch_us(arrived_at) / 1e7)::BIGINT AS batch_no,
           event.event_id, event.event_name, event.time AS event_time, event.event_url,
           member.member_id, member.other_services, venue.venue_name, venue.lat, venue.lon,
           grp.group_id, grp.group_name, grp.group_city, grp.group_country,
           grp.group_lat, grp.group_lon,
           [t.topic_name FOR t IN grp.group_topics] AS topic_names,
           list_distinct(topic_names) AS topic_set,
           if(topic_names IS NULL, NULL,
              coalesce(list_aggregate(topic_names, 'string_agg', '|'), '')) AS topics
    FROM rsvps
),
yes AS (FROM answers WHERE response = 'yes'),
scorable AS (FROM yes WHERE mtime IS NOT NULL AND event_id IS NOT NULL),
mentions AS (SELECT *, unnest(topic_set) AS topic FROM yes)"""


def floor_to_multiple(value: str, step: int) -> str:
    """Return SQL that rounds `value` down to a multiple of `step`."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def millis_to_timestamp(millis: str) -> str:
    return f"make_timestamp(({millis}) * 1000)"


def round_to_nine_digits(score: str) -> str:
    """Return SQL that rounds `score` to nine significant digits; an epsilon rounds ties up."""
    return f"printf('%.8e', {score} * (1 + 1e-14))::DOUBLE"
