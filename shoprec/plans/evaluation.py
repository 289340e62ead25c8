"""Evaluation jobs: next-item pairs, the popularity model's hit rate (per
window pair, and with the legacy arithmetic), and the business success threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, evaluation, popularity, profiling
from shoprec.plans import reference_sql as R
from shoprec.plans.splits import events_with_split
from shoprec.sources import tables

_TRAIN_MODEL = (
    "ev_all AS (SELECT DISTINCT * FROM session_events), "
    "pos AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, event_id) - 1 AS position, "
    "count(*) OVER (PARTITION BY session_id) AS n FROM ev_all), "
    "hold AS (SELECT * FROM pos WHERE n > 8 AND position BETWEEN "
    "CAST('0x' || substr(md5('42:' || CAST(session_id AS VARCHAR)), 1, 8) AS BIGINT) % (n - 2) AND "
    "CAST('0x' || substr(md5('42:' || CAST(session_id AS VARCHAR)), 1, 8) AS BIGINT) % (n - 2) + 2), "
    "ev AS (SELECT * FROM ev_all WHERE event_id NOT IN (SELECT event_id FROM hold)), "
    + ", ".join([R.POPULARITY, R.CURRENT, R.CAST, R.PRIORS, R.SCORED, R.TOP10])
)

_PAIRS = (
    "pairs AS (SELECT h.event_id, h.session_id, h.user_id, h.product_id, c.category, "
    "lead(h.product_id) OVER (PARTITION BY h.session_id ORDER BY h.position) AS next_product_id, "
    "lead(h.position) OVER (PARTITION BY h.session_id ORDER BY h.position) AS np "
    "FROM hold h LEFT JOIN cast_cur c ON c.product_id = h.product_id AND c.category IS NOT NULL "
    "QUALIFY np IS NOT NULL)"
)

NEXT_EVENT_PAIRS_SQL = "WITH " + _TRAIN_MODEL + ", " + _PAIRS + (
    " SELECT event_id, session_id, user_id, product_id, category, next_product_id FROM pairs"
)

NEXT_ITEM_ACCURACY_SQL = "WITH " + _TRAIN_MODEL + ", " + _PAIRS + (
    " SELECT count(*) AS pairs, count(*) FILTER (WHERE next_product_id IN (SELECT product_id FROM top10)) AS hits, "
    "CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE next_product_id IN (SELECT product_id FROM top10)) "
    "/ count(*) END AS accuracy FROM pairs"
)

NEXT_ITEM_ACCURACY_LEGACY_SQL = "WITH " + _TRAIN_MODEL + (
    ", num AS (SELECT row_number() OVER (ORDER BY session_id, timestamp, event_id) - 1 AS r, product_id FROM hold), "
    "tot AS (SELECT count(*) AS n, 3 * ceil((count(*) - 3) / 3.0) AS lim FROM hold), "
    "cmp AS (SELECT a.r, b.product_id AS nxt FROM num a JOIN num b ON b.r = a.r + 1, tot WHERE a.r < tot.lim) "
    "SELECT (SELECT count(*) FROM cmp) AS compared, "
    "(SELECT count(*) FROM cmp WHERE nxt IN (SELECT product_id FROM top10)) AS hits, "
    "CASE WHEN n > 0 THEN 100.0 * (SELECT count(*) FROM cmp WHERE nxt IN (SELECT product_id FROM top10)) "
    "/ (2.0 * n / 3.0) END AS accuracy FROM tot"
)

SUCCESS_THRESHOLD_SQL = "WITH " + _TRAIN_MODEL + ", " + _PAIRS + (
    ", acc AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE next_product_id IN "
    "(SELECT product_id FROM top10)) / count(*) END AS accuracy FROM pairs), "
    "span AS (SELECT date_diff('day', min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE))) + 1 AS days, "
    "count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS views FROM ev_all), "
    "dv AS (SELECT CASE WHEN days > 0 THEN views / days END AS daily_views FROM span) "
    "SELECT daily_views, CASE WHEN daily_views > 0 THEN 41 / daily_views END AS alpha, accuracy / 100 AS hit_ratio, "
    "(accuracy / 100) >= (41 / NULLIF(daily_views, 0)) AS passed FROM dv, acc"
)

ONLINE_HIT_RATE_SQL = R.with_(
    R.EVENTS, R.CURRENT, R.CAST,
    "lists AS (SELECT DISTINCT * FROM served_lists WHERE recommendations IS NOT NULL)",
    "nxt AS (SELECT response_id, event_id, ev.product_id FROM lists JOIN ev USING (session_id) "
    "WHERE ev.timestamp > served_at "
    "QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ev.timestamp, event_id) = 1)",
    "marked AS (SELECT model, category, event_id IS NOT NULL AS followed, "
    "coalesce(list_contains(recommendations, nxt.product_id), false) AS hit FROM lists "
    "LEFT JOIN nxt USING (response_id) LEFT JOIN cast_cur c ON c.product_id = lists.product_id)",
) + (
    "SELECT model, category, count(*) AS responses, count(*) FILTER (WHERE followed) AS followed, "
    "count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_ratio FROM marked GROUP BY ALL"
)


def _current_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.castable_products(curation.latest_listings(tables.read_catalog(spark, data_dir)))


def _train_popularity(spark: SparkSession, data_dir: str, split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train").select("event_id", "product_id")
    counts = popularity.product_popularity(train)
    current = curation.latest_listings(tables.read_catalog(spark, data_dir))
    return popularity.top_products(popularity.scored_products(current, counts), 10)


def next_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out event but a window's last, with the next product in its window."""
    split = events_with_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    return evaluation.next_event_pairs(test, _current_castable(spark, data_dir))


def _written_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session split, checkpointed once: the training side fits the model and
    the test side is scored, so the plan would otherwise run twice."""
    return events_with_split(spark, data_dir).checkpoint(eager=True)


def _popularity_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _written_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    pairs = evaluation.next_event_pairs(test, _current_castable(spark, data_dir))
    return evaluation.popular_hits(pairs, _train_popularity(spark, data_dir, split))


def next_item_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of the popularity model (fit on the training events) over next-item pairs."""
    return _popularity_accuracy(spark, data_dir)


def next_item_accuracy_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model scored with the legacy arithmetic: across windows, over two thirds of the rows."""
    split = _written_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    return evaluation.legacy_hits(test, _train_popularity(spark, data_dir, split))


def success_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the hit ratio reaches 41 divided by the mean number of daily views."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["timestamp", "event_type"])
    days = profiling.daily_counts(events, (F.col("event_type") == "VIEW_PRODUCT").cast("int"))
    daily = days.agg(F.try_divide(F.sum("events").cast("double"), F.count(F.lit(1)).cast("double")).alias(
        "daily_views"
    ))
    acc = _popularity_accuracy(spark, data_dir)
    alpha = F.try_divide(F.lit(41.0), F.col("daily_views"))
    hit_ratio = F.col("accuracy") / 100.0
    return daily.crossJoin(acc).select(
        "daily_views", alpha.alias("alpha"), hit_ratio.alias("hit_ratio"), (hit_ratio >= alpha).alias("passed")
    )


def online_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users went on to a product that had just been recommended, per model and category browsed."""
    columns = ["response_id", "served_at", "session_id", "product_id", "model", "recommendations"]
    served = tables.read_served_lists(spark, data_dir).where(F.col("recommendations").isNotNull())
    events = curation.unique_events(tables.read_events(spark, data_dir), ["session_id", "timestamp", "product_id"])
    followed = evaluation.next_events(served.select(*columns).distinct(), events)
    browsed = followed.join(_current_castable(spark, data_dir).select("product_id", "category"), "product_id", "left")
    hit = F.array_contains("recommendations", F.col("next_event.product_id"))
    return browsed.groupBy("model", "category").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("next_event").alias("followed"),
        F.count_if(hit).alias("hits"),
        (F.count_if(hit) / F.count(F.lit(1))).alias("hit_ratio"),
    )
