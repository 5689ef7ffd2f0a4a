"""DuckDB reference queries for the scoring jobs."""

from groundswell.plans.sql import (
    ANSWERS_CTES,
    floor_to_multiple,
    millis_to_timestamp,
    round_to_nine_digits,
)

_NO_SAVED_SCORES = "(FROM saved_scores LIMIT 0)"


def _batches_cte(source: str = "scorable") -> str:
    return f"""
batches AS (
    SELECT event_id, batch_no, count(*) AS yes_rows, max(mtime) AS newest,
           first(topics ORDER BY arrival) AS topics, first(topic_set ORDER BY arrival) AS topic_set,
           first(group_country ORDER BY arrival) AS group_country,
           row_number() OVER (PARTITION BY event_id ORDER BY batch_no) AS step,
           count(*) OVER (PARTITION BY event_id) AS steps
    FROM {source} GROUP BY event_id, batch_no
)"""


def _scores_cte(
    name: str = "scores",
    clock: str = "b.newest",
    saved: str = _NO_SAVED_SCORES,
    settings: str = "(SELECT 10000 AS period_ms, 50 AS decay_percent)",
) -> str:
    decayed = (
        f"s.score * pow(1 - decay_percent / 100, ({clock} - s.last_mtime) // period_ms)"
    )
    return f"""
{name} AS (
    SELECT b.*, period_ms, decay_percent, coalesce({decayed}, 0) + b.yes_rows / 2 AS score,
           b.newest AS last_mtime, coalesce(s.yes_count, 0) + b.yes_rows AS yes_count,
           NULL::BIGINT AS gap, false AS is_late
    FROM batches b LEFT JOIN {saved} s USING (event_id), {settings} WHERE b.step = 1
    UNION ALL
    SELECT b.*, period_ms, decay_percent, {decayed} + b.yes_rows / 2, {clock},
           s.yes_count + b.yes_rows, ({clock} - s.last_mtime) // period_ms, b.newest < s.last_mtime
    FROM {name} s JOIN batches b ON b.event_id = s.event_id AND b.step = s.step + 1
)"""


def _top_topics_sql(group_key: str, source: str) -> str:
    return f"""
SELECT {group_key},
       row_number() OVER (PARTITION BY {group_key} ORDER BY {round_to_nine_digits("sum(heat)")} DESC, topic)::INT
           AS place,
       topic, sum(heat) AS topic_score, count(*) AS event_count
FROM (SELECT {group_key}, heat, unnest(topic_set) AS topic FROM {source} WHERE isfinite(heat))
WHERE {group_key} IS NOT NULL GROUP BY {group_key}, topic QUALIFY place <= 10"""


_HISTORY_CTES = f"WITH RECURSIVE {ANSWERS_CTES}, {_batches_cte()}, {_scores_cte()}"
_HEAT_AT_BATCH_START = """(
    SELECT *, score * pow(0.5, greatest((batch_no * 10000 - last_mtime) // 10000, 0)) AS heat
    FROM scores
)"""
_HEAT_NOW = """(
    SELECT *, score * pow(0.5, ((SELECT max(mtime) FROM scorable) - last_mtime) // 10000) AS heat
    FROM scores WHERE step = steps
)"""

SCORE_HISTORY = f"""{_HISTORY_CTES}
SELECT event_id, batch_no, topics, score, last_mtime, yes_count FROM scores"""

LATEST_SCORES = f"""{_HISTORY_CTES}
SELECT event_id, topics, score, last_mtime, yes_count FROM scores WHERE step = steps"""

BATCH_ROLLUP = f"""{_HISTORY_CTES}
SELECT event_id, batch_no, yes_rows, last_mtime, topics, gap, pow(0.5, gap) AS decay FROM scores"""

CLAMPED_SCORES = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_batches_cte()}, {_scores_cte(clock="greatest(b.newest, s.last_mtime)")}
SELECT event_id, batch_no, score, last_mtime, yes_count, is_late FROM scores"""

WARM_STARTED_SCORES = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_batches_cte()}, {_scores_cte(saved="saved_scores")}
SELECT event_id, batch_no, score, last_mtime, yes_count FROM scores"""

UPSERTED_SCORES = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_batches_cte()}, {_scores_cte(saved="saved_scores")}
SELECT event_id, topics, score, last_mtime, yes_count,
       if(event_id IN (SELECT event_id FROM saved_scores), 'updated', 'inserted') AS outcome
FROM scores WHERE step = steps
UNION ALL
SELECT event_id,
       if(event_topics IS NULL, NULL,
          coalesce(list_aggregate(event_topics, 'string_agg', '|'), '')),
       score, last_mtime, yes_count, 'kept'
FROM saved_scores ANTI JOIN scores USING (event_id)"""

TOPIC_SCORES = f"""
WITH RECURSIVE {ANSWERS_CTES},
by_topic AS (SELECT * REPLACE (topic AS event_id) FROM mentions WHERE mtime IS NOT NULL),
{_batches_cte("by_topic")}, {_scores_cte()}
SELECT event_id AS topic, batch_no, score, last_mtime, yes_count FROM scores"""

DISTINCT_MEMBER_SCORES = f"""
WITH RECURSIVE {ANSWERS_CTES},
firsts AS (
    FROM scorable WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, member_id ORDER BY arrival) = 1
),
{_batches_cte("firsts")}, {_scores_cte()}
SELECT event_id, batch_no, score, last_mtime, yes_count AS member_count FROM scores"""

EVENT_LIVES = f"""
WITH RECURSIVE {ANSWERS_CTES},
silences AS (
    SELECT *, batch_no - lag(batch_no) OVER (PARTITION BY event_id ORDER BY batch_no) AS silence
    FROM scorable
),
lives AS (
    SELECT * REPLACE (
        count(*) FILTER (silence > 30) OVER (PARTITION BY event_id ORDER BY batch_no)
        || ':' || event_id AS event_id
    ) FROM silences
),
{_batches_cte("lives")}, {_scores_cte()}
SELECT event_id[instr(event_id, ':') + 1:] AS event_id, min(batch_no) AS first_batch,
       max(batch_no) AS last_batch, arg_max(score, step) AS score,
       arg_max(last_mtime, step) AS last_mtime, max(yes_count) AS yes_count
FROM scores GROUP BY scores.event_id"""

WEIGHTED_MEAN_RATES = f"""
WITH {ANSWERS_CTES},
counts AS (
    SELECT event_id, batch_no, count(*) AS n FROM yes WHERE event_id IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT t.event_id, t.batch_no, t.n AS yes_rows, min(b.batch_no) AS first_batch,
           sum(b.n * pow(0.5, t.batch_no - b.batch_no)) AS weighted
    FROM counts t JOIN counts b ON b.event_id = t.event_id AND b.batch_no <= t.batch_no GROUP BY ALL
)
SELECT event_id, batch_no, yes_rows,
       list_sum([pow(0.5, age) FOR age IN range(batch_no - first_batch + 1)]) AS weight_sum,
       weighted / weight_sum AS mean_rate
FROM sums"""

EVENT_TIME_SCORES = f"""
WITH {ANSWERS_CTES},
minutes AS (
    SELECT event_id, {floor_to_multiple("mtime", 60000)} + 60000 AS minute_end, count(*) AS yes_rows
    FROM scorable GROUP BY ALL
)
SELECT m.*, sum(0.5 * pow(0.5, (minute_end - mtime) / 10000)) AS score, count(*) AS yes_count
FROM minutes m JOIN scorable s ON s.event_id = m.event_id AND s.mtime < m.minute_end GROUP BY ALL"""

TOP_EVENTS_PER_BATCH = f"""{_HISTORY_CTES}
SELECT batch_no,
       row_number() OVER (PARTITION BY batch_no ORDER BY {round_to_nine_digits("heat")} DESC, event_id)::INT
           AS place,
       event_id, score, heat
FROM {_HEAT_AT_BATCH_START} WHERE isfinite(heat) QUALIFY place <= 10"""

TOP_TOPICS_PER_BATCH = _HISTORY_CTES + _top_topics_sql("batch_no", _HEAT_AT_BATCH_START)

TOP_EVENTS_NOW = f"""{_HISTORY_CTES}
SELECT row_number() OVER (ORDER BY {round_to_nine_digits("heat")} DESC, event_id)::INT AS place,
       event_id, heat AS current_score, last_mtime, yes_count
FROM {_HEAT_NOW} WHERE isfinite(heat) QUALIFY place <= 100"""

TOP_TOPICS_PER_COUNTRY = _HISTORY_CTES + _top_topics_sql("group_country", _HEAT_NOW)

_PARAMETER_GRID = """(
    SELECT period_ms, unnest([10, 30, 50]) AS decay_percent
    FROM (SELECT unnest([10000, 60000, 600000]) AS period_ms)
)"""

SCORES_BY_SETTING = f"""
WITH RECURSIVE {ANSWERS_CTES}, {_batches_cte()}, {_scores_cte(settings=_PARAMETER_GRID)}
SELECT event_id, period_ms, decay_percent, arg_max(score, step) AS score,
       max(score) FILTER (NOT isnan(score)) AS peak_score
FROM scores GROUP BY ALL"""

SCORES_BY_BATCH_LENGTH = " UNION ALL ".join(f"""(
WITH RECURSIVE {ANSWERS_CTES},
recut AS (
    SELECT * REPLACE (floor(epoch_us(arrived_at) / {batch_ms}e3)::BIGINT AS batch_no) FROM scorable
),
{_batches_cte("recut")}, {_scores_cte()}
SELECT event_id, {batch_ms} AS batch_ms, count(*) AS batch_count, arg_max(score, step) AS score,
       max(score) FILTER (NOT isnan(score)) AS peak_score
FROM scores GROUP BY event_id
)""" for batch_ms in (2_000, 10_000, 60_000))

STATE_SIZES = f"""
WITH {ANSWERS_CTES},
active AS (SELECT DISTINCT event_id, {floor_to_multiple("batch_no", 6)} // 6 AS minute_no FROM scorable),
minutes AS (SELECT DISTINCT minute_no AS now FROM active)
SELECT {millis_to_timestamp("now * 60000")} AS minute_start,
       count(*) FILTER (minute_no = now) AS active_events,
       count(DISTINCT event_id) - count(DISTINCT event_id) FILTER (minute_no < now) AS new_events,
       count(DISTINCT event_id) AS held_for_ever,
       count(DISTINCT event_id) FILTER (minute_no > now - 5) AS held_with_expiry
FROM minutes JOIN active ON minute_no <= now GROUP BY now"""

LATE_BATCHES = f"""{_HISTORY_CTES}, {_scores_cte("clamped", clock="greatest(b.newest, s.last_mtime)")}
SELECT event_id, count(*) AS batch_count, count(*) FILTER (s.gap < 0) AS late_batches,
       min(s.gap) AS least_gap, max(s.score) FILTER (NOT isnan(s.score)) AS peak_score,
       max(c.score) AS clamped_peak
FROM scores s JOIN clamped c USING (event_id, step) GROUP BY event_id HAVING late_batches > 0"""

BEST_SMOOTHING_FACTORS = f"""
WITH {ANSWERS_CTES},
busy AS (SELECT topic, count(*) AS yes_rows FROM mentions GROUP BY topic HAVING yes_rows >= 100),
counts AS (SELECT topic, batch_no, count(*) AS n FROM mentions GROUP BY ALL),
span AS (SELECT unnest(generate_series(min(batch_no), max(batch_no))) AS batch_no FROM answers),
series AS (
    SELECT topic, yes_rows, list([coalesce(n, 0)::DOUBLE, 0] ORDER BY batch_no) AS points
    FROM (FROM busy, span) LEFT JOIN counts USING (topic, batch_no) GROUP BY ALL
),
fits AS (
    SELECT topic, yes_rows, alpha, list_reduce(
        list_prepend([0::DOUBLE, 0], points),
        lambda fit, point: [
            fit[1] + alpha / 100 * (point[1] - fit[1]), fit[2] + (point[1] - fit[1]) ** 2
        ]
    )[2] / len(points) AS error
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 30, 50, 70, 90]) AS alpha FROM series)
)
SELECT topic, yes_rows, first(alpha ORDER BY error, alpha) AS alpha_percent,
       min(error) AS best_error, min(error) FILTER (alpha = 50) AS default_error
FROM fits GROUP BY ALL"""

BOARD_DEMAND = f"""{_HISTORY_CTES},
candidates AS (
    SELECT *, (SELECT coalesce(sum(b.yes_rows), 0) FROM batches b
               WHERE b.event_id = s.event_id AND b.batch_no - s.batch_no BETWEEN 1 AND 6) AS demand
    FROM scores s WHERE isfinite(score)
),
boards AS (
    FROM (SELECT batch_no, event_id, demand,
                 unnest(['score', 'batch_rows', 'rows_so_far', 'demand']) AS ranked_by,
                 unnest([{round_to_nine_digits("score")}, yes_rows, yes_count, demand]) AS measure
          FROM candidates)
    QUALIFY row_number() OVER (PARTITION BY batch_no, ranked_by
                               ORDER BY measure DESC, event_id) <= 10
)
SELECT batch_no, b.ranked_by, count(*) AS event_count, sum(b.demand)::BIGINT AS demand_rows,
       count(ideal.demand) AS hits
FROM boards b LEFT JOIN (FROM boards WHERE ranked_by = 'demand' AND demand > 0) ideal
    USING (batch_no, event_id)
GROUP BY ALL"""
