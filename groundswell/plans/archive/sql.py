"""DuckDB reference queries for the archive jobs."""

from groundswell.plans.sql import ANSWERS_CTES, floor_to_multiple, millis_to_timestamp

_YEARS_1_TO_9999 = "BETWEEN -62135596800000 AND 253402300799999"

ANSWER_TIMESTAMPS = f"""
WITH {ANSWERS_CTES}
SELECT message_id, rsvp_id, event_id, response,
       {millis_to_timestamp(f"if(mtime {_YEARS_1_TO_9999}, mtime, NULL)")} AS responded_at,
       {millis_to_timestamp(f"if(event_time {_YEARS_1_TO_9999}, event_time, NULL)")} AS event_starts_at
FROM answers"""

SHORT_RECORDS = f"""
WITH {ANSWERS_CTES}
SELECT message_id, mtime, event_id, group_city, group_country, group_lat, group_lon, lat, lon,
       len(topic_names)::INT AS topic_count, topics
FROM scorable"""

MESSAGES_WITHOUT_RESENDS = """
WITH messages AS (
    SELECT DISTINCT message_id, arrived_at, rsvp_id, mtime, response, event.event_id FROM rsvps
)
FROM messages m WHERE NOT EXISTS (
    FROM messages e
    WHERE e.rsvp_id = m.rsvp_id AND e.mtime = m.mtime AND e.response IS NOT DISTINCT FROM m.response
      AND (e.arrived_at, e.message_id) < (m.arrived_at, m.message_id)
      AND epoch_us(m.arrived_at) - epoch_us(e.arrived_at) <= 600000000
)"""

CURRENT_RSVPS = f"""
WITH {ANSWERS_CTES}
SELECT rsvp_id, message_id, mtime, response, guests, event_id, member_id,
       min(mtime) OVER (PARTITION BY rsvp_id) AS first_mtime
FROM answers WHERE rsvp_id IS NOT NULL AND mtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC, arrival DESC) = 1"""

EVENT_CATALOG = f"""
WITH {ANSWERS_CTES}
SELECT event_id,
       arg_max(
           COLUMNS(['event_name', 'event_time', 'event_url',
                    'venue_name', 'group_id', 'group_name']),
           (mtime, arrival)
       ),
       min(mtime) AS first_mtime, max(mtime) AS last_mtime
FROM answers WHERE event_id IS NOT NULL AND mtime IS NOT NULL GROUP BY event_id"""

GROUP_TOPIC_VERSIONS = f"""
WITH {ANSWERS_CTES},
sightings AS (
    SELECT group_id, mtime, list_sort(arg_max(topic_set, arrival)) AS names FROM answers
    WHERE group_id IS NOT NULL AND mtime IS NOT NULL AND topic_set IS NOT NULL GROUP BY ALL
),
changes AS (
    FROM sightings
    QUALIFY names IS DISTINCT FROM lag(names) OVER (PARTITION BY group_id ORDER BY mtime)
)
SELECT group_id, (row_number() OVER history)::INT AS version_no,
       coalesce(list_aggregate(names, 'string_agg', '|'), '') AS topics,
       mtime AS valid_from, lead(mtime) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY group_id ORDER BY mtime)"""

FIELD_PROFILE = f"""
WITH {ANSWERS_CTES},
fields AS (
    SELECT {millis_to_timestamp(floor_to_multiple("batch_no", 60) + " * 10000")} AS window_start, unnest([
        ('response', response NOT IN ('yes', 'no')),
        ('mtime', mtime::HUGEINT * 1000 > epoch_us(arrived_at)),
        ('event_id', regexp_matches(event_id, '^$|^ | $')),
        ('group_city', regexp_matches(group_city, '^$|^ | $')),
        ('group_country', regexp_matches(group_country, '^$|^ | $')),
        ('group_lat', abs(group_lat) > 90), ('group_lon', abs(group_lon) > 180),
        ('lat', abs(lat) > 90), ('lon', abs(lon) > 180),
        ('group_topics', len(topic_set) = 0)
    ]) AS field
    FROM answers
)
SELECT window_start, field[1] AS field_name, count(*) AS total_rows,
       count(*) FILTER (field[2] IS NULL) AS null_rows, count(*) FILTER (field[2]) AS odd_rows
FROM fields GROUP BY ALL"""
