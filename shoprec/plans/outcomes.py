"""Reports on recommendations that users were shown: the live experiment between models, and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprec.operators import curation, outcomes
from shoprec.plans import reference_sql as R
from shoprec.sources import tables

MODEL_EXPERIMENT_SQL = R.with_(
    R.EVENTS,
    "lists AS (SELECT DISTINCT * FROM served_lists WHERE session_id IS NOT NULL AND model IS NOT NULL)",
    "hits AS (SELECT DISTINCT session_id FROM lists JOIN ev USING (session_id) "
    "WHERE ev.timestamp > served_at AND list_contains(recommendations, ev.product_id))",
    "visits AS (SELECT session_id, min(model) AS model, session_id IN (SELECT session_id FROM hits) AS success "
    "FROM lists GROUP BY session_id HAVING count(DISTINCT model) = 1)",
    "rates AS (SELECT model, count(*) AS visits, count(*) FILTER (WHERE success) AS successes, "
    "count(*) FILTER (WHERE success) / count(*) AS p FROM visits GROUP BY model)",
    "diffs AS (SELECT r.*, r.p - c.p AS difference, 1.96 * sqrt(r.p * (1 - r.p) / r.visits + c.p * (1 - c.p) / c.visits) "
    "AS width FROM rates r LEFT JOIN rates c ON c.model = 'basic' AND r.model <> 'basic')",
) + (
    "SELECT model, visits, successes, p AS success_rate, difference, difference - width AS low, difference + width AS high, "
    "CASE WHEN difference - width > 0 THEN 'better' WHEN difference + width < 0 THEN 'worse' "
    "WHEN difference IS NOT NULL THEN 'open' END AS verdict FROM diffs"
)

RECOMMENDED_SALES_SQL = R.with_(
    R.EVENTS, R.CURRENT, R.CAST,
    "buys AS (SELECT * FROM ev WHERE event_type = 'BUY_PRODUCT' AND product_id IS NOT NULL "
    "QUALIFY purchase_id IS NULL OR "
    "row_number() OVER (PARTITION BY purchase_id, product_id ORDER BY timestamp, event_id) = 1)",
    "priced AS (SELECT b.*, coalesce((SELECT CASE WHEN count(*) FILTER (WHERE listed_at <= b.timestamp) > 0 "
    "THEN arg_max_null(price, listed_at) FILTER (WHERE listed_at <= b.timestamp) ELSE arg_min_null(price, listed_at) END "
    "FROM catalog c WHERE c.product_id = b.product_id), 0) * (1 - coalesce(offered_discount, 0) / 100) AS worth, "
    "EXISTS (SELECT 1 FROM served_lists s WHERE s.session_id = b.session_id AND s.served_at < b.timestamp "
    "AND list_contains(s.recommendations, b.product_id)) AS recommended FROM buys b)",
) + (
    "SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, category, count(*) AS purchases, sum(worth) AS sales, "
    "count(*) FILTER (WHERE recommended) AS recommended_purchases, "
    "coalesce(sum(worth) FILTER (WHERE recommended), 0) AS recommended_sales "
    "FROM priced LEFT JOIN cast_cur USING (product_id) GROUP BY ALL"
)


def model_experiment(spark: SparkSession, data_dir: str, control: str = "basic") -> DataFrame:
    """In which share of visits users went on to a product they had been shown, per model and against the control."""
    visits = outcomes.visit_outcomes(tables.read_served_lists(spark, data_dir), tables.read_events(spark, data_dir))
    return outcomes.compare_with_control(visits, control)


def recommended_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category at the prices then in force, and the part that followed a recommendation."""
    catalog = tables.read_catalog(spark, data_dir)
    return outcomes.sales_after_recommendations(
        outcomes.purchases(tables.read_events(spark, data_dir)),
        outcomes.price_periods(catalog),
        curation.castable_products(curation.latest_listings(catalog)),
        outcomes.first_shown(tables.read_served_lists(spark, data_dir)),
    )
