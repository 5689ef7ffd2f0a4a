"""DuckDB reference queries for the location jobs."""

from groundswell.plans.sql import ANSWERS_CTES, round_to_nine_digits


def _position_sql(lat: str, lon: str) -> str:
    is_valid = (
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND NOT ({lat} = 0 AND {lon} = 0)"
    )
    return f"if({is_valid}, {{lat: {lat}, lon: {lon}}}, NULL)"


_LOCATED_ANSWERS_CTE = f"""
placed AS (
    SELECT *, {_position_sql("lat", "lon")} AS venue, {_position_sql("group_lat", "group_lon")} AS centre,
           0.5 * pow(0.5, (max(mtime) OVER () - mtime) / 10000) AS heat
    FROM scorable
)"""

NEARBY_TOP_EVENTS = f"""
WITH {ANSWERS_CTES}, {_LOCATED_ANSWERS_CTE},
held AS (SELECT event_id, sum(heat) AS heat, arg_max(venue, arrival) AS v FROM placed GROUP BY ALL),
cities AS (
    SELECT group_country, group_city, arg_max(centre, arrival) AS c FROM placed
    WHERE group_country IS NOT NULL AND group_city IS NOT NULL GROUP BY ALL
),
distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(v.lat - c.lat) / 2) ** 2
        + cos(radians(v.lat)) * cos(radians(c.lat)) * sin(radians(v.lon - c.lon) / 2) ** 2
    ))) AS distance_km
    FROM cities, held WHERE v IS NOT NULL AND c IS NOT NULL
)
SELECT group_country, group_city,
       row_number() OVER (
           PARTITION BY group_country, group_city ORDER BY {round_to_nine_digits("heat")} DESC, event_id
       )::INT AS place,
       event_id, heat, distance_km
FROM distances WHERE distance_km <= 50 QUALIFY place <= 5"""

HEAT_MAP = f"""
WITH {ANSWERS_CTES}, {_LOCATED_ANSWERS_CTE}
SELECT cells_per_degree, floor(spot.lat * cells_per_degree)::INT AS lat_cell,
       floor(spot.lon * cells_per_degree)::INT AS lon_cell, count(*) AS yes_rows,
       count(DISTINCT event_id) AS event_count, sum(heat) AS heat
FROM (SELECT *, coalesce(venue, centre) AS spot, unnest([1, 4, 16]) AS cells_per_degree FROM placed)
WHERE spot IS NOT NULL GROUP BY ALL"""

PLACE_TOTALS = f"""
WITH {ANSWERS_CTES}
SELECT CASE grouping(group_country, group_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END AS place_level,
       group_country, group_city, count(*) AS yes_rows, count(DISTINCT event_id) AS event_count,
       count(DISTINCT member_id) AS member_count
FROM yes GROUP BY ROLLUP (group_country, group_city)"""

TOPIC_CITY_SPREAD = f"""
WITH {ANSWERS_CTES}
SELECT topic, group_country, group_city, count(*) AS yes_rows, min(mtime) AS first_mtime,
       min(mtime) - min(min(mtime)) OVER (PARTITION BY topic) AS delay_ms,
       rank() OVER (PARTITION BY topic ORDER BY min(mtime))::INT AS city_order
FROM mentions WHERE mtime IS NOT NULL AND group_country IS NOT NULL AND group_city IS NOT NULL
GROUP BY topic, group_country, group_city"""
