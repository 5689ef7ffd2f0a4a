"""DuckDB reference queries for the member and group jobs."""

from groundswell.plans.sql import ANSWERS_CTES

_AUDIENCES_CTE = """
audiences AS (
    SELECT group_id, member_id, count(*) OVER (PARTITION BY group_id) AS size FROM yes
    WHERE group_id IS NOT NULL AND member_id IS NOT NULL GROUP BY group_id, member_id
)"""


def _label_vote_sql(labels: str, source_key: str, target_key: str) -> str:
    return f"""(
    SELECT {target_key}, step, arg_max(label, (votes, label)) AS label FROM (
        SELECT {target_key}, step, label, count(*) AS votes FROM {labels} JOIN audiences USING ({source_key})
        GROUP BY ALL
    ) GROUP BY {target_key}, step
)"""


RAPID_RESPONDERS = f"""
WITH {ANSWERS_CTES},
windows AS (
    SELECT s.member_id, s.mtime, count(DISTINCT w.event_id) AS events
    FROM scorable s JOIN scorable w
      ON w.member_id = s.member_id AND w.mtime >= s.mtime AND w.mtime < s.mtime + 60000
    GROUP BY ALL
),
totals AS (
    SELECT member_id, count(DISTINCT event_id) AS event_count, count(*) AS yes_rows
    FROM scorable GROUP BY member_id
)
SELECT member_id, events AS peak_events, mtime AS peak_mtime, event_count, yes_rows
FROM windows JOIN totals USING (member_id) WHERE events >= 5
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY events DESC, mtime) = 1"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {ANSWERS_CTES},
claims AS (
    SELECT DISTINCT * FROM (
        UNPIVOT (SELECT member_id, other_services.* FROM answers WHERE member_id IS NOT NULL)
        ON facebook, twitter, tumblr, flickr, linkedin INTO NAME service VALUE account
    ) WHERE replace(account.identifier, ' ', '') != ''
),
reach AS (
    SELECT member_id, member_id AS other FROM answers WHERE member_id IS NOT NULL
    UNION
    SELECT r.member_id, b.member_id FROM reach r JOIN claims a ON a.member_id = r.other
    JOIN claims b ON b.service = a.service AND b.account = a.account
)
SELECT member_id, min(other) AS person_id, count(*) AS account_count
FROM reach GROUP BY member_id"""

SIMILAR_GROUPS = f"""
WITH {ANSWERS_CTES}, {_AUDIENCES_CTE}
SELECT a.group_id AS group_a, b.group_id AS group_b, a.size AS a_members, b.size AS b_members,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.member_id = b.member_id AND a.group_id < b.group_id
WHERE a.size >= 5 AND b.size >= 5 GROUP BY 1, 2, 3, 4 HAVING similarity >= 0.25"""

GROUP_COMMUNITIES = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_AUDIENCES_CTE},
spread AS (
    SELECT DISTINCT group_id, 0 AS step, group_id AS label FROM audiences
    UNION ALL
    SELECT group_id, step + 1, label
    FROM {_label_vote_sql(_label_vote_sql("spread", "group_id", "member_id"), "member_id", "group_id")}
    WHERE step < 10
)
SELECT group_id, size AS member_count, label AS community_id,
       count(*) OVER (PARTITION BY label) AS community_size
FROM spread JOIN (SELECT DISTINCT group_id, size FROM audiences) USING (group_id) WHERE step = 10"""
