"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The tables are registered as views under their own names: session_events,
catalog, shop_users and rec_requests. Each job module keeps the full reference
query of each of its jobs beside the job's code.
"""

from __future__ import annotations

from shoprec.functions.category import TARGET_CATEGORIES

_TARGETS = ", ".join("'" + t.replace("'", "''") + "'" for t in TARGET_CATEGORIES)

# One row per event_id; re-delivered copies are identical rows.
EVENTS = "ev AS (SELECT DISTINCT * FROM session_events)"

# The current catalogue row per product: greatest listed_at.
CURRENT = (
    "cur AS (SELECT * FROM catalog "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listed_at DESC) = 1)"
)

# Current products with their one target category, or null when the path does not cast.
CAST = (
    "cast_cur AS (SELECT cur.*, CASE WHEN len(list_distinct(list_filter(string_split(category_path, ';'), "
    f"lambda x: x IN ({_TARGETS})))) = 1 THEN list_filter(string_split(category_path, ';'), "
    f"lambda x: x IN ({_TARGETS}))[1] END AS category FROM cur)"
)

# Events per product over one row per event_id.
POPULARITY = "pop AS (SELECT product_id, count(*) AS events FROM ev WHERE product_id IS NOT NULL GROUP BY product_id)"

# Priors and scores of the weighted rating.
PRIORS = (
    "cand AS (SELECT cur.product_id, cur.user_rating, pop.events AS v FROM cur JOIN pop USING (product_id) "
    "WHERE cur.user_rating IS NOT NULL AND pop.events >= 1), "
    "priors AS (SELECT avg(user_rating) AS c, quantile_cont(v, 0.8) AS m FROM cand)"
)
SCORED = (
    "scored AS (SELECT product_id, v AS popularity, user_rating, "
    "v / (v + m) * user_rating + m / (v + m) * c AS score FROM cand, priors WHERE v >= m)"
)
TOP10 = (
    "top10 AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank, "
    "product_id, score FROM scored ORDER BY score DESC, product_id LIMIT 10)"
)

# Stand-in segment lists: group_id = user_id mod 8, zero activity padded, top 10 per category.
SEGMENT_LISTS = (
    "pairs AS (SELECT user_id, product_id, count(*) AS n FROM ev "
    "WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL), "
    "grp AS (SELECT DISTINCT CAST(user_id % 8 AS INTEGER) AS group_id FROM pairs), "
    "seen AS (SELECT DISTINCT product_id FROM pairs), "
    "act AS (SELECT CAST(user_id % 8 AS INTEGER) AS group_id, product_id, sum(n) AS a FROM pairs GROUP BY ALL), "
    "grid AS (SELECT g.group_id, s.product_id, coalesce(act.a, 0) AS activities FROM grp g CROSS JOIN seen s "
    "LEFT JOIN act ON act.group_id = g.group_id AND act.product_id = s.product_id), "
    "lists AS (SELECT grid.group_id, c.category, CAST(row_number() OVER (PARTITION BY grid.group_id, c.category "
    "ORDER BY grid.activities DESC, grid.product_id) AS INTEGER) AS rank, grid.product_id, "
    "CAST(grid.activities AS BIGINT) AS activities FROM grid JOIN cast_cur c USING (product_id) "
    "WHERE c.category IS NOT NULL QUALIFY rank <= 10)"
)

# Requests, one per request_id, with the parsed user id.
REQUESTS = (
    "req AS (SELECT DISTINCT * FROM rec_requests), "
    "parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(user_id, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(user_id, ' ') AS BIGINT) END AS uid FROM req)"
)

# Enriched events and the user profiles built on them.
PROFILES = (
    "cnt AS (SELECT e.user_id, c.category, e.product_id, count(*) AS interactions FROM ev e "
    "JOIN cast_cur c USING (product_id) WHERE e.user_id IS NOT NULL AND c.category IS NOT NULL GROUP BY ALL), "
    "pct AS (SELECT user_id, category, quantile_cont(interactions, 0.9) AS p FROM cnt GROUP BY ALL), "
    "profiles AS (SELECT cnt.user_id, cnt.category, cnt.product_id, cnt.interactions FROM cnt "
    "JOIN pct USING (user_id, category) WHERE cnt.interactions >= pct.p)"
)
PROFILE_RANKING = (
    "ranking AS (SELECT group_id, category, CAST(row_number() OVER (PARTITION BY group_id, category "
    "ORDER BY interactions DESC, product_id) AS INTEGER) AS rank, product_id, interactions FROM "
    "(SELECT CAST(user_id % 8 AS INTEGER) AS group_id, category, product_id, "
    "CAST(sum(interactions) AS BIGINT) AS interactions FROM profiles GROUP BY ALL))"
)

# Session holdout: sessions of more than 8 events, a 3-event window at a hashed start.
HOLDOUT = (
    "pos AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, event_id) - 1 AS position, "
    "count(*) OVER (PARTITION BY session_id) AS n FROM ev), "
    "hold AS (SELECT * FROM pos WHERE n > 8 AND position BETWEEN "
    "CAST('0x' || substr(md5('42:' || CAST(session_id AS VARCHAR)), 1, 8) AS BIGINT) % (n - 2) AND "
    "CAST('0x' || substr(md5('42:' || CAST(session_id AS VARCHAR)), 1, 8) AS BIGINT) % (n - 2) + 2)"
)


def with_(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "
