"""Popularity jobs: event counts, the weighted-rating model and hot products.

The popularity model ranks products by a rating shrunk toward the catalogue
mean, weighted by how many events a product drew. Everything here joins the
catalogue only after events are reduced to one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, popularity, related
from shoprec.plans import reference_sql as R
from shoprec.sources import model_json, tables
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import resolve_out_dir

PRODUCT_POPULARITY_SQL = R.with_(R.EVENTS, R.POPULARITY) + "SELECT product_id, events FROM pop"

PRODUCTS_WITH_POPULARITY_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT) + (
    "SELECT cur.product_id, product_name, category_path, price, user_rating, pop.events AS popularity "
    "FROM cur JOIN pop USING (product_id)"
)

SCORE_PRIORS_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.PRIORS) + (
    "SELECT c AS avg_rating, m AS min_popularity FROM priors"
)

SCORED_PRODUCTS_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.PRIORS, R.SCORED) + "SELECT * FROM scored"

POPULARITY_MODEL_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.PRIORS, R.SCORED, R.TOP10) + (
    "SELECT * FROM top10"
)

CATEGORY_RANKING_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.CAST, R.PRIORS, R.SCORED) + (
    "SELECT c.category, CAST(row_number() OVER (PARTITION BY c.category ORDER BY s.score DESC, s.product_id) "
    "AS INTEGER) AS rank, s.product_id, s.score FROM scored s JOIN cast_cur c USING (product_id) "
    "WHERE c.category IS NOT NULL"
)

RELATED_PRODUCTS_SQL = R.with_(
    "inside AS (SELECT DISTINCT session_id, product_id FROM session_events WHERE product_id IN "
    "(SELECT product_id FROM catalog))",
    "visits AS (SELECT product_id, count(*) AS n FROM inside GROUP BY product_id)",
    "pairs AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions FROM inside a "
    "JOIN inside b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL)",
    "alike AS (SELECT pairs.*, sessions / (a.n + b.n - sessions) AS similarity FROM pairs "
    "JOIN visits a USING (product_id) JOIN visits b ON b.product_id = related_product_id)",
) + (
    "SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, "
    "related_product_id) AS INTEGER) AS rank, related_product_id, sessions, similarity FROM alike QUALIFY rank <= 10"
)

_HOT = "hot AS (SELECT * FROM pop WHERE events > (SELECT quantile_cont(events, 0.95) FROM pop))"

HOT_PRODUCT_EVENTS_SQL = R.with_(R.EVENTS, R.POPULARITY, _HOT) + (
    "SELECT ev.* FROM ev WHERE product_id IN (SELECT product_id FROM hot)"
)

HOT_PRODUCTS_SQL = R.with_(R.EVENTS, R.POPULARITY, _HOT, R.CURRENT) + (
    "SELECT cur.product_id, product_name, category_path, price, user_rating, hot.events "
    "FROM cur JOIN hot USING (product_id)"
)

HOT_PRODUCT_BREAKDOWN_SQL = R.with_(R.EVENTS, R.POPULARITY, _HOT, R.CURRENT) + (
    "SELECT 'product_name' AS dimension, product_name AS value, CAST(sum(hot.events) AS BIGINT) AS events "
    "FROM cur JOIN hot USING (product_id) GROUP BY product_name UNION ALL "
    "SELECT 'category_path', category_path, CAST(sum(hot.events) AS BIGINT) "
    "FROM cur JOIN hot USING (product_id) GROUP BY category_path"
)

HOT_PRODUCT_RATINGS_SQL = R.with_(R.EVENTS, R.POPULARITY, _HOT, R.CURRENT) + (
    "SELECT count(user_rating) AS rated, avg(user_rating) AS mean_rating, max(user_rating) AS max_rating, "
    "min(user_rating) AS min_rating FROM cur JOIN hot USING (product_id)"
)

RECOMMEND_POPULAR_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.PRIORS, R.SCORED, R.TOP10) + (
    "SELECT r.request_id, (SELECT list(product_id ORDER BY rank) FROM top10) AS recommendations "
    "FROM (SELECT DISTINCT request_id FROM rec_requests) r"
)

LOAD_POPULARITY_MODEL_SQL = R.with_(R.EVENTS, R.POPULARITY, R.CURRENT, R.PRIORS, R.SCORED, R.TOP10) + (
    "SELECT rank, product_id FROM top10"
)


def _popularity_inputs(spark: SparkSession, data_dir: str, events: DataFrame | None = None):
    """(per-product counts, current catalogue rows)."""
    if events is None:
        events = tables.read_events(spark, data_dir)
    events = events.where(F.col("product_id").isNotNull())
    counts = popularity.product_popularity(curation.unique_events(events, ["product_id"]))
    current = curation.latest_listings(tables.read_catalog(spark, data_dir))
    return counts, current


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per product; a view and a buy each count once."""
    counts, _ = _popularity_inputs(spark, data_dir)
    return counts


def products_with_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalogue rows of products with events, with their event count."""
    counts, current = _popularity_inputs(spark, data_dir)
    return popularity.products_with_popularity(current.drop("listed_at"), counts)


def score_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted rating's priors: mean rating and 80th popularity percentile."""
    counts, current = _popularity_inputs(spark, data_dir)
    return popularity.score_priors(current, counts)


def scored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated products at or above the popularity cut-off, with their weighted rating."""
    counts, current = _popularity_inputs(spark, data_dir)
    return popularity.scored_products(current, counts)


def popularity_model(spark: SparkSession, data_dir: str, events: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The popularity model's rows (rank, product_id, score), not yet saved."""
    counts, current = _popularity_inputs(spark, data_dir, events)
    return popularity.top_products(popularity.scored_products(current, counts), n)


def save_popularity(model: DataFrame, out: str) -> DataFrame:
    """Write the model table and its JSON export under `out`; return the table."""
    saved = write_and_reload(model, sub(out, "model"))
    model_json.save_id_list(saved, sub(out, "model.json"))
    return saved


def build_popularity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the top ten products by popularity-weighted rating."""
    out = resolve_out_dir(spark, "popularity_model", out_dir)
    return save_popularity(popularity_model(spark, data_dir), out)


def save_popularity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the popularity model, save it, and return its JSON export as one row."""
    out = resolve_out_dir(spark, "popularity_model", out_dir)
    save_popularity(popularity_model(spark, data_dir), out)
    return model_json.read_document(spark, sub(out, "model.json"))


def load_popularity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the popularity model, then restore it from the JSON export."""
    out = resolve_out_dir(spark, "popularity_model", out_dir)
    save_popularity(popularity_model(spark, data_dir), out)
    return model_json.load_id_list(spark, sub(out, "model.json"))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored product ranked within its category; priors and cut-off stay global."""
    counts, current = _popularity_inputs(spark, data_dir)
    scored = popularity.scored_products(current, counts)
    return popularity.category_ranking(scored, curation.castable_products(current))


def approx_popularity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80th popularity percentile from a bounded-error quantile sketch."""
    counts, current = _popularity_inputs(spark, data_dir)
    return popularity.approx_popularity_cutoff(current, counts)


def hot_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of products strictly above the 95th popularity percentile.

    These are at most a twentieth of the products, so their ids are broadcast and
    the events, most of them of few products, are neither moved nor sorted for it.
    """
    events = curation.unique_events(tables.read_events(spark, data_dir).where(F.col("product_id").isNotNull()))
    hot = popularity.hot_products(popularity.product_popularity(events))
    return events.join(F.broadcast(hot.select("product_id")), "product_id", "left_semi").select(*events.columns)


def _hot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, current = _popularity_inputs(spark, data_dir)
    hot = popularity.hot_products(counts)
    return current.join(hot, "product_id", "inner")


def hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalogue rows of hot products with their event counts."""
    return _hot_current(spark, data_dir).select(
        "product_id", "product_name", "category_path", "price", "user_rating", "events"
    )


def hot_product_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of hot products per product name and, separately, per full path."""
    hot = _hot_current(spark, data_dir)
    by_name = hot.groupBy(F.col("product_name").alias("value")).agg(F.sum("events").alias("events"))
    by_path = hot.groupBy(F.col("category_path").alias("value")).agg(F.sum("events").alias("events"))
    return by_name.select(F.lit("product_name").alias("dimension"), "value", "events").unionByName(
        by_path.select(F.lit("category_path").alias("dimension"), "value", "events")
    )


def hot_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, maximum and minimum rating of hot products."""
    hot = _hot_current(spark, data_dir)
    return hot.agg(
        F.count("user_rating").alias("rated"),
        F.avg("user_rating").alias("mean_rating"),
        F.max("user_rating").alias("max_rating"),
        F.min("user_rating").alias("min_rating"),
    )


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request gets the popularity model's list, whatever it asks for."""
    model = popularity_model(spark, data_dir)
    ids = model.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))), lambda e: e["product_id"]).alias(
            "recommendations"
        )
    )
    requests = tables.read_requests(spark, data_dir).select("request_id").distinct()
    return requests.crossJoin(F.broadcast(ids))


def related_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each listed product, the n products that share the most of its visits, to show beside it."""
    listed = tables.read_catalog(spark, data_dir).select("product_id").distinct()
    events = tables.read_events(spark, data_dir).select("session_id", "product_id")
    return related.related_products(events.join(listed, "product_id", "left_semi"), n)
