"""DuckDB reference queries for the event jobs."""

from groundswell.plans.sql import ANSWERS_CTES, floor_to_multiple, millis_to_timestamp

HEADCOUNTS = f"""
WITH {ANSWERS_CTES},
seats AS (
    FROM answers WHERE event_id IS NOT NULL AND member_id IS NOT NULL AND mtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, member_id ORDER BY (mtime, arrival) DESC) = 1
)
SELECT event_id, count(*) FILTER (response = 'yes') AS yes_members,
       count(*) FILTER (response = 'no') AS no_members,
       count(*) - yes_members - no_members AS other_members,
       coalesce(sum(guests) FILTER (response = 'yes' AND guests > 0), 0)::BIGINT AS guest_total,
       yes_members + guest_total AS headcount
FROM seats GROUP BY event_id"""

QUICK_CANCELLATIONS = """
SELECT n.rsvp_id, n.mtime AS no_mtime, max(y.mtime) AS yes_mtime, no_mtime - yes_mtime AS held_ms
FROM rsvps n JOIN rsvps y ON y.rsvp_id = n.rsvp_id AND n.mtime - y.mtime BETWEEN 1 AND 600000
WHERE n.response = 'no' AND y.response = 'yes' GROUP BY n.rsvp_id, n.mtime"""

EVENT_MINUTE_COUNTS = f"""
WITH {ANSWERS_CTES}
SELECT event_id, {millis_to_timestamp(floor_to_multiple("mtime", 60000))} AS minute_start,
       count(*) FILTER (response = 'yes') AS yes_rows, count(*) FILTER (response = 'no') AS no_rows,
       count(*) - yes_rows - no_rows AS other_rows
FROM answers
WHERE event_id IS NOT NULL AND epoch_us(arrived_at) < ({floor_to_multiple("mtime", 60000)} + 180000) * 1000
GROUP BY event_id, minute_start"""

EVENT_RUSHES = f"""
WITH {ANSWERS_CTES},
silences AS (
    SELECT event_id, mtime,
           mtime - lag(mtime) OVER (PARTITION BY event_id ORDER BY mtime) AS silence
    FROM scorable
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 60000) OVER (PARTITION BY event_id ORDER BY mtime) AS rush
    FROM silences
)
SELECT event_id, min(mtime) AS first_mtime, max(mtime) AS last_mtime, count(*) AS yes_rows
FROM numbered GROUP BY event_id, rush"""
