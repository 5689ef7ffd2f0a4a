"""DuckDB reference queries for the message log jobs."""

CONSUMER_LAG = """
WITH positions AS (
    SELECT consumer_name, partition_no, arg_max(offset_no, (stored_at, offset_no)) AS stored_offset
    FROM stored_offsets WHERE offset_no IS NOT NULL GROUP BY ALL
)
SELECT consumer_name, partition_no, stored_offset, max(offset_no) AS last_offset,
       count(*) FILTER (coalesce(offset_no > stored_offset, true)) AS pending_messages,
       min(arrived_at) FILTER (coalesce(offset_no > stored_offset, true)) AS oldest_pending
FROM (FROM (SELECT DISTINCT consumer_name FROM stored_offsets), rsvp_messages)
LEFT JOIN positions USING (consumer_name, partition_no) GROUP BY ALL"""

OFFSET_REWINDS = """
WITH steps AS (
    SELECT consumer_name, partition_no, stored_at AS rewound_at,
           lag(max(offset_no)) OVER (PARTITION BY consumer_name, partition_no ORDER BY stored_at)
               AS from_offset,
           max(offset_no) AS to_offset
    FROM stored_offsets WHERE offset_no IS NOT NULL GROUP BY consumer_name, partition_no, stored_at
)
SELECT *, (
    SELECT count(*) FROM rsvp_messages m
    WHERE m.partition_no = steps.partition_no AND offset_no > to_offset AND offset_no <= from_offset
) AS replayed_messages
FROM steps WHERE to_offset < from_offset"""
