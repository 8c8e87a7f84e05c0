"""DuckDB statements restating the batch activity results."""

from __future__ import annotations

from lumenflow.schemas import EVENT_FIELDS

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$"

_FIELDS = ",\n       ".join(
    (
        f"CASE WHEN regexp_matches(j->>'timestamp', '{_ISO}') THEN CAST(j->>'timestamp' AS TIMESTAMPTZ) END "
        f"AS \"timestamp\""
    )
    if f == "timestamp"
    else f"j->>'{f}' AS {f}"
    for f in EVENT_FIELDS
)

PARSED_EVENTS_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, decode("value") AS txt FROM activity_messages
), o AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM m
)
SELECT "partition", "offset", broker_time,
       {_FIELDS}
FROM o
"""

_COLS = ", ".join(["\"partition\"", "\"offset\""] + [f'"{f}"' for f in EVENT_FIELDS])

VALID_EVENTS_SQL_FULL = f"SELECT * FROM ({PARSED_EVENTS_SQL}) p WHERE user_id IS NOT NULL AND event_type IS NOT NULL"

PARSED_EVENTS_OUT_SQL = f"SELECT {_COLS} FROM ({PARSED_EVENTS_SQL}) p"
VALID_EVENTS_SQL = f"SELECT {_COLS} FROM ({VALID_EVENTS_SQL_FULL}) v"

DISTINCT_USERS_SQL = f"SELECT DISTINCT user_id FROM ({VALID_EVENTS_SQL_FULL}) v"


def _windowed(branch_filter: str, key: str, measure: str, name: str) -> str:
    return f"""
WITH b AS (SELECT * FROM ({VALID_EVENTS_SQL_FULL}) v WHERE {branch_filter}),
w AS (
  SELECT *, max("timestamp") OVER (ORDER BY broker_time, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM b
), kept AS (
  SELECT * FROM w WHERE "timestamp" IS NOT NULL
                    AND (seen IS NULL OR "timestamp" > seen - INTERVAL 10 MINUTE)
), g AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS ws, {key}, {measure} AS {name} FROM kept GROUP BY ALL
)
SELECT CAST(ws AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
       CAST((ws + INTERVAL 5 MINUTE) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_end, {key}, {name}
FROM g WHERE ws + INTERVAL 5 MINUTE <= (SELECT max("timestamp") FROM b) - INTERVAL 10 MINUTE
"""


ACTIVE_USERS_BY_WINDOW_SQL = _windowed("TRUE", "event_type", "count(*)", "active_users")
DISTINCT_ACTIVE_USERS_BY_WINDOW_SQL = _windowed("TRUE", "event_type", "count(DISTINCT user_id)", "active_users")
PAGE_VIEWS_BY_WINDOW_SQL = _windowed("event_type = 'page_view'", "page", "count(*)", "view_count")
PRODUCT_VIEWS_BY_WINDOW_SQL = _windowed("event_type = 'product_view'", "product_id", "count(*)", "view_count")
CART_ADDS_BY_WINDOW_SQL = _windowed("event_type = 'add_to_cart'", "product_id", "count(*)", "cart_count")


def _popular(event_type: str, key: str) -> str:
    return f"""
SELECT {key}, count(*) AS view_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS position
FROM ({VALID_EVENTS_SQL_FULL}) v WHERE event_type = '{event_type}' AND {key} IS NOT NULL GROUP BY {key}
"""


POPULAR_PAGES_SQL = _popular("page_view", "page")
POPULAR_PRODUCTS_SQL = _popular("product_view", "product_id")

_AT = "TIMESTAMPTZ '2026-02-28 18:00:00+00'"

EVENT_TYPE_COUNTERS_SQL = f"""
WITH e AS (SELECT event_type, "timestamp" AS t FROM ({VALID_EVENTS_SQL_FULL}) v
           WHERE "timestamp" IS NOT NULL AND "timestamp" <= {_AT}),
s AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY event_type ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY event_type ORDER BY t) > INTERVAL 24 HOUR
                     THEN 1 ELSE 0 END AS restart FROM e),
r AS (SELECT event_type, max(CASE WHEN restart = 1 THEN t END) AS since, max(t) AS last_t FROM s GROUP BY event_type)
SELECT s.event_type, count(*) AS event_count
FROM s JOIN r ON s.event_type = r.event_type
WHERE s.t >= r.since AND {_AT} - r.last_t <= INTERVAL 24 HOUR
GROUP BY s.event_type
"""

ACTIVE_USER_SET_SQL = f"""
WITH e AS (SELECT user_id, "timestamp" AS t FROM ({VALID_EVENTS_SQL_FULL}) v
           WHERE "timestamp" IS NOT NULL AND "timestamp" <= {_AT}),
g AS (SELECT t, t - lag(t) OVER (ORDER BY t) AS gap FROM e),
p AS (SELECT coalesce(max(CASE WHEN gap > INTERVAL 1 HOUR THEN t END), min(t)) AS start, max(t) AS last_t FROM g)
SELECT user_id, CAST(max(t) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen
FROM e, p WHERE e.t >= p.start AND {_AT} - p.last_t <= INTERVAL 1 HOUR
GROUP BY user_id
"""

LATE_EVENTS_BY_WINDOW_SQL = f"""
WITH b AS (SELECT * FROM ({VALID_EVENTS_SQL_FULL}) v),
w AS (
  SELECT *, max("timestamp") OVER (ORDER BY broker_time, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM b
), late AS (
  SELECT * FROM w WHERE NOT ("timestamp" IS NOT NULL
                             AND (seen IS NULL OR "timestamp" > seen - INTERVAL 10 MINUTE))
)
SELECT CAST(time_bucket(INTERVAL 5 MINUTE, "timestamp") AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
       CAST((time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE) AT TIME ZONE 'UTC' AS TIMESTAMP)
         AS window_end,
       event_type, count(*) AS late_events
FROM late GROUP BY ALL
"""

ACTIVE_USERS_OVER_TIME_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT user_id, "timestamp" AT TIME ZONE 'UTC' AS t FROM ({VALID_EVENTS_SQL_FULL}) v WHERE "timestamp" IS NOT NULL
), g AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM (SELECT DISTINCT t FROM e) d
), starts AS (SELECT t FROM g WHERE before IS NULL OR t - before > INTERVAL 1 HOUR
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-22', TIMESTAMP '2026-03-01 12:00:00', INTERVAL 1 HOUR)) AS h
), marked AS (
  SELECT h, (SELECT max(t) FROM starts WHERE t <= h) AS since, (SELECT max(t) FROM e WHERE t <= h) AS latest FROM hours
), live AS (SELECT h, CASE WHEN h - latest <= INTERVAL 1 HOUR THEN since END AS since FROM marked)
SELECT h, count(DISTINCT user_id), since FROM live LEFT JOIN e ON t BETWEEN since AND h GROUP BY h, since
"""

PRODUCT_FUNNEL_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT product_id, user_id, event_type, "timestamp" AS t FROM ({VALID_EVENTS_SQL_FULL}) v
  WHERE "timestamp" IS NOT NULL AND product_id IS NOT NULL
), viewed AS (SELECT product_id, user_id, min(t) AS t FROM e WHERE event_type = 'product_view' GROUP BY ALL
), carted AS (
  SELECT product_id, user_id, min(e.t) AS t FROM e JOIN viewed v USING (product_id, user_id)
  WHERE event_type = 'add_to_cart' AND e.t >= v.t GROUP BY ALL
), bought AS (
  SELECT DISTINCT product_id, user_id FROM e JOIN carted c USING (product_id, user_id)
  WHERE event_type = 'purchase' AND e.t >= c.t
), n AS (
  SELECT product_id, count(*) AS v, (SELECT count(*) FROM carted c WHERE c.product_id = viewed.product_id) AS c,
         (SELECT count(*) FROM bought b WHERE b.product_id = viewed.product_id) AS b
  FROM viewed GROUP BY product_id
)
SELECT product_id, product_name, category, v, c, b,
       (((2 * c * 10000 + v) // (2 * v)) / 10000)::DECIMAL(5,4), (((2 * b * 10000 + v) // (2 * v)) / 10000)::DECIMAL(5,4)
FROM n LEFT JOIN products USING (product_id)
"""

ACTIVE_USER_PERIODS_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT user_id, "timestamp" AT TIME ZONE 'UTC' AS t FROM ({VALID_EVENTS_SQL_FULL}) v WHERE "timestamp" IS NOT NULL
), g AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM (SELECT DISTINCT t FROM e) d
), p AS (
  SELECT t, count(*) FILTER (before IS NULL OR t - before > INTERVAL 1 HOUR) OVER (ORDER BY t) AS period FROM g
), ends AS (SELECT period, max(t) AS last FROM p GROUP BY period)
SELECT user_id, min(t), any_value(last) + INTERVAL 1 HOUR
FROM e JOIN p USING (t) JOIN ends USING (period) GROUP BY user_id, period
"""

USER_VISITS_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT DISTINCT {", ".join(f'"{f}"' for f in EVENT_FIELDS)} FROM ({VALID_EVENTS_SQL_FULL}) v WHERE "timestamp" IS NOT NULL
), g AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS pause FROM e
), v AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR)
    OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT user_id, min("timestamp") AT TIME ZONE 'UTC', max("timestamp") AT TIME ZONE 'UTC', count(*),
       count(*) FILTER (event_type = 'page_view'),
       count(DISTINCT product_id) FILTER (event_type = 'product_view'), bool_or(event_type = 'purchase')
FROM v GROUP BY user_id, visit
"""
