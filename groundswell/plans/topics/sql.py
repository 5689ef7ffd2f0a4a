"""DuckDB reference queries that define the expected output of the topic jobs."""

from groundswell.plans.sql import ANSWERS_CTES, floor_to_multiple, millis_to_timestamp


def _topic_counts_cte(window_ms: int) -> str:
    return f"""
counts AS (
    SELECT topic, {floor_to_multiple("mtime", window_ms)} AS start_ms, count(*) AS n
    FROM mentions WHERE mtime IS NOT NULL GROUP BY ALL
)"""


def _topic_pairs_ctes(source_table: str, entity_col: str) -> str:
    return f"""
listings AS (
    SELECT DISTINCT {entity_col} AS lister, unnest(topic_set) AS topic FROM {source_table}
    WHERE {entity_col} IS NOT NULL
),
sizes AS (SELECT topic, count(*) AS size FROM listings GROUP BY topic),
sized AS (FROM listings JOIN sizes USING (topic)),
pairs AS (
    SELECT a.topic AS a, b.topic AS b, a.size AS size_a, b.size AS size_b, count(*) AS shared
    FROM sized a JOIN sized b ON a.lister = b.lister AND a.topic != b.topic GROUP BY ALL
)"""


TRENDING_SPELLS = f"""
WITH {ANSWERS_CTES}, {_topic_counts_cte(60000)},
boards AS (
    SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY n DESC, topic) AS place
    FROM counts QUALIFY place <= 10
),
spells AS (
    SELECT *, start_ms - 60000 * row_number() OVER (PARTITION BY topic ORDER BY start_ms) AS spell
    FROM boards
)
SELECT topic, {millis_to_timestamp("min(start_ms)")} AS spell_start, count(*) AS minute_count,
       min(place)::INT AS best_place, sum(n)::BIGINT AS yes_rows
FROM spells GROUP BY topic, spell"""

RISING_TOPICS = f"""
WITH {ANSWERS_CTES}, {_topic_counts_cte(600000)},
gains AS (
    SELECT c.start_ms, c.topic, c.n AS yes_rows, coalesce(p.n, 0) AS previous_rows,
           yes_rows - previous_rows AS gain
    FROM counts c LEFT JOIN counts p ON p.topic = c.topic AND p.start_ms = c.start_ms - 600000
)
SELECT {millis_to_timestamp("start_ms")} AS window_start,
       row_number() OVER (PARTITION BY start_ms ORDER BY gain DESC, topic)::INT AS place,
       topic, yes_rows, previous_rows, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10"""

TOPIC_BURSTS = f"""
WITH {ANSWERS_CTES},
counts AS (
    SELECT topic, {floor_to_multiple("batch_no", 6)} // 6 AS minute_no, count(*) AS n
    FROM mentions GROUP BY ALL
)
SELECT c.topic, {millis_to_timestamp("c.minute_no * 60000")} AS minute_start, c.n AS yes_rows,
       coalesce(sum(p.n * pow(0.5, c.minute_no - p.minute_no)), 0) AS baseline
FROM counts c LEFT JOIN counts p ON p.topic = c.topic AND c.minute_no - p.minute_no BETWEEN 1 AND 10
GROUP BY c.topic, c.minute_no, c.n HAVING yes_rows >= 5 AND yes_rows >= 4 * baseline"""

TOPIC_SLIDING_COUNTS = f"""
WITH {ANSWERS_CTES}
SELECT topic, {millis_to_timestamp(floor_to_multiple("mtime", 120000) + " - 120000 * back")} AS window_start,
       count(*) AS yes_rows, max(mtime) AS last_mtime
FROM (SELECT topic, mtime, unnest(range(5)) AS back FROM mentions WHERE mtime IS NOT NULL)
GROUP BY ALL"""

TOPIC_PAIR_LIFTS = f"""
WITH {ANSWERS_CTES}, {_topic_pairs_ctes("yes", "event_id")}
SELECT a AS topic_a, b AS topic_b, shared AS both_events, size_a AS a_events, size_b AS b_events,
       shared * (SELECT count(DISTINCT lister) FROM listings) / (size_a * size_b) AS lift
FROM pairs WHERE a < b AND shared >= 3"""

TOPIC_PAGE_RANKS = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_topic_pairs_ctes("answers", "group_id")},
nodes AS (
    SELECT topic, (SELECT count(*) FROM pairs WHERE a = topic) AS neighbour_count,
           count(*) OVER () AS n
    FROM sizes
),
moves AS (
    SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share FROM pairs
    UNION ALL SELECT x.topic, y.topic, 1 / x.n FROM nodes x, nodes y WHERE x.neighbour_count = 0
    UNION ALL SELECT topic, topic, 0 FROM nodes
),
ranks AS (
    SELECT topic, n, 0 AS step, 1 / n AS centrality FROM nodes
    UNION ALL
    SELECT b, n, step + 1, 0.15 / n + 0.85 * sum(centrality * share)
    FROM ranks JOIN moves ON a = topic WHERE step < 20 GROUP BY b, n, step
)
SELECT topic, neighbour_count, centrality FROM ranks JOIN nodes USING (topic) WHERE step = 20"""

TOPIC_FAMILIES = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_topic_pairs_ctes("answers", "group_id")},
reach AS (
    SELECT topic, topic AS other FROM sizes
    UNION
    SELECT topic, b FROM reach JOIN pairs ON a = other
    WHERE shared >= 2 AND 10 * shared >= size_a + size_b - shared
)
SELECT topic, size AS group_count, min(other) AS family, count(*) AS family_size
FROM reach JOIN sizes USING (topic) GROUP BY ALL"""

SPELLING_VARIANTS = rf"""
WITH {ANSWERS_CTES},
counts AS (SELECT topic, count(*) AS yes_rows FROM mentions GROUP BY topic)
SELECT *, first(topic ORDER BY yes_rows DESC, topic) OVER alike AS usual_spelling,
       count(*) OVER alike AS spelling_count, (sum(yes_rows) OVER alike)::BIGINT AS total_mentions
FROM counts
WINDOW alike AS (PARTITION BY lower(trim(regexp_replace(topic, '[ \t\r\n]+', ' ', 'g'), ' ')))
QUALIFY spelling_count > 1"""
