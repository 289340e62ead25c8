"""Curation jobs: turn the raw tables into clean event, product and user tables.

Each job reads a folder of raw tables, writes its clean table (and quarantine)
under a fresh run folder, and returns the clean table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.category import cast_failure
from shoprec.operators import curation
from shoprec.plans import reference_sql as R
from shoprec.schemas import EVENT_COLUMNS
from shoprec.sources import tables
from shoprec.sources.event_lines import parse_lines
from shoprec.sources.written import sub, write_and_reload, write_split
from shoprec.workspace import resolve_out_dir

CLEAN_EVENTS_SQL = R.with_(R.EVENTS) + (
    "SELECT ev.* FROM ev WHERE user_id IS NOT NULL AND product_id IS NOT NULL "
    "AND event_type IN ('VIEW_PRODUCT', 'BUY_PRODUCT') "
    "AND product_id IN (SELECT product_id FROM catalog) AND user_id IN (SELECT user_id FROM shop_users)"
)

CURRENT_PRODUCTS_SQL = R.with_(R.CURRENT, R.CAST) + (
    "SELECT product_id, product_name, category_path, price, user_rating, listed_at, category "
    "FROM cast_cur WHERE category IS NOT NULL"
)

UNIQUE_USERS_SQL = "SELECT DISTINCT user_id, name, city, street FROM shop_users"


def curate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean event table: one row per event_id, usable rows only.

    Unusable events go to `quarantine` (event_id, reason) with the first failing
    check. One pass writes both, partitioned by outcome.
    """
    out = resolve_out_dir(spark, "curate_events", out_dir)
    events = curation.unique_events(tables.read_events(spark, data_dir))
    flagged = curation.event_failure_reason(
        events, tables.read_catalog(spark, data_dir), tables.read_users(spark, data_dir)
    )
    flagged = flagged.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    parts = write_split(flagged.select(*EVENT_COLUMNS, "reason", "outcome"), sub(out, "events"), "outcome",
                        ["clean", "quarantine"])
    return parts["clean"].select(*EVENT_COLUMNS)


def curated_event_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by `curate_events` into `out_dir`: (event_id, reason)."""
    return spark.read.parquet(sub(out_dir, "events")).where(F.col("outcome") == "quarantine").select(
        "event_id", "reason"
    )


def curate_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product table: the current listing per product with its cast category.

    Products whose current path does not cast go to a quarantine with the path
    and the reason.
    """
    out = resolve_out_dir(spark, "curate_catalog", out_dir)
    current = curation.with_category(curation.latest_listings(tables.read_catalog(spark, data_dir)))
    flagged = current.withColumn("reason", cast_failure("category_path")).withColumn(
        "outcome", F.when(F.col("category").isNotNull(), "clean").otherwise("quarantine")
    )
    parts = write_split(flagged, sub(out, "products"), "outcome", ["clean", "quarantine"])
    return parts["clean"].drop("reason")


def curate_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User table: one row per user_id, values exactly as stored."""
    out = resolve_out_dir(spark, "curate_users", out_dir)
    users = curation.unique_users(tables.read_users(spark, data_dir))
    return write_and_reload(users, sub(out, "users"))


def import_event_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events from a JSON Lines export of the click log.

    A line that is not one complete event is set aside unchanged: the run's
    `lines` table holds such lines under outcome=rejected.
    """
    out = resolve_out_dir(spark, "import_event_lines", out_dir)
    parts = write_split(parse_lines(tables.read_event_lines(spark, data_dir)), sub(out, "lines"), "outcome",
                        ["loaded", "rejected"])
    return parts["loaded"].drop("line")
