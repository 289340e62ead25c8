"""Profiling jobs: integrity, completeness, keys, ranges, paths, cities, days.

They answer the questions an analyst asks before modelling: are keys unique
and consistent across tables, how complete is each column, how are products,
users and events spread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, profiling
from shoprec.plans import reference_sql as R
from shoprec.plans.popularity import popularity_model
from shoprec.sources import tables
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import resolve_out_dir

INTEGRITY_AUDIT_SQL = R.with_(R.EVENTS) + (
    "SELECT 'users_without_events' AS check, count(DISTINCT user_id) AS violations FROM shop_users "
    "WHERE user_id NOT IN (SELECT user_id FROM ev WHERE user_id IS NOT NULL) UNION ALL "
    "SELECT 'products_without_events', count(DISTINCT product_id) FROM catalog "
    "WHERE product_id NOT IN (SELECT product_id FROM ev WHERE product_id IS NOT NULL) UNION ALL "
    "SELECT 'events_unknown_user', count(*) FROM ev WHERE user_id IS NOT NULL "
    "AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) UNION ALL "
    "SELECT 'events_unknown_product', count(*) FROM ev WHERE product_id IS NOT NULL "
    "AND product_id NOT IN (SELECT product_id FROM catalog WHERE product_id IS NOT NULL) UNION ALL "
    "SELECT 'events_null_user', count(*) FROM ev WHERE user_id IS NULL UNION ALL "
    "SELECT 'events_null_product', count(*) FROM ev WHERE product_id IS NULL UNION ALL "
    "SELECT 'repeated_user_ids', count(*) FROM (SELECT user_id FROM shop_users GROUP BY user_id HAVING count(*) > 1) "
    "UNION ALL SELECT 'repeated_product_ids', count(*) FROM "
    "(SELECT product_id FROM catalog GROUP BY product_id HAVING count(*) > 1) UNION ALL "
    "SELECT 'repeated_event_ids', count(*) FROM (SELECT event_id FROM session_events GROUP BY event_id "
    "HAVING count(*) > 1)"
)

KEY_PROFILE_SQL = (
    "SELECT 'catalog.product_id' AS key_column, min(product_id) AS min_value, max(product_id) AS max_value, "
    "count(DISTINCT product_id) AS distinct_values FROM catalog UNION ALL "
    "SELECT 'shop_users.user_id', min(user_id), max(user_id), count(DISTINCT user_id) FROM shop_users UNION ALL "
    "SELECT 'session_events.session_id', min(session_id), max(session_id), count(DISTINCT session_id) "
    "FROM session_events"
)

UNIQUENESS_PROFILE_SQL = (
    "SELECT 'catalog.product_name' AS column_name, count(product_name) AS non_null, "
    "count(DISTINCT product_name) AS distinct_values FROM catalog UNION ALL "
    "SELECT 'shop_users.name', count(name), count(DISTINCT name) FROM shop_users UNION ALL "
    "SELECT 'shop_users.street', count(street), count(DISTINCT street) FROM shop_users"
)

VALUE_RANGES_SQL = R.with_(R.CURRENT) + (
    "SELECT 'price' AS column_name, min(price) AS min_value, max(price) AS max_value FROM cur UNION ALL "
    "SELECT 'user_rating', min(user_rating), max(user_rating) FROM cur"
)

DISTINCT_CATEGORY_PATHS_SQL = R.with_(R.CURRENT) + (
    "SELECT row_number() OVER (ORDER BY encode(category_path)) AS position, category_path FROM "
    "(SELECT DISTINCT category_path FROM cur WHERE category_path IS NOT NULL)"
)

PRODUCTS_PER_PATH_SQL = R.with_(R.CURRENT) + (
    "SELECT category_path, count(*) AS products FROM cur WHERE category_path IS NOT NULL GROUP BY category_path"
)

PRODUCTS_PER_CATEGORY_SQL = R.with_(R.CURRENT, R.CAST) + (
    "SELECT category, count(*) AS products FROM cast_cur WHERE category IS NOT NULL GROUP BY category"
)

USERS_PER_CITY_SQL = "SELECT city, count(*) AS users FROM (SELECT DISTINCT * FROM shop_users) GROUP BY city"

DAILY_ACTIVITY_SQL = R.with_(
    R.EVENTS,
    "days AS (SELECT CAST(timestamp AS DATE) AS day FROM ev)",
    "cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days "
    "HAVING count(*) > 0)",
) + "SELECT cal.day, count(days.day) AS events FROM cal LEFT JOIN days USING (day) GROUP BY cal.day"

TABLE_PREVIEW_SQL = R.with_(R.EVENTS) + "SELECT * FROM ev ORDER BY event_id LIMIT 10"

INTERACTION_COUNTS_SQL = R.with_(R.EVENTS) + (
    "SELECT user_id, product_id, count(*) AS interactions FROM ev "
    "WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"
)

INTERACTION_DENSITY_SQL = R.with_(
    R.EVENTS,
    "p AS (SELECT DISTINCT user_id, product_id FROM ev WHERE user_id IS NOT NULL AND product_id IS NOT NULL)",
) + (
    "SELECT count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products, "
    "CASE WHEN count(*) > 0 THEN count(*) / (count(DISTINCT user_id) * count(DISTINCT product_id)) END AS density "
    "FROM p"
)

ENRICH_EVENTS_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST) + (
    "SELECT ev.event_id, ev.session_id, ev.timestamp, ev.user_id, ev.product_id, ev.event_type, "
    "c.product_name, c.price, c.user_rating, c.category FROM ev JOIN cast_cur c USING (product_id) "
    "WHERE c.category IS NOT NULL"
)

CATEGORY_EVENT_COUNTS_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST) + (
    "SELECT c.category, count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS views, "
    "count(*) FILTER (WHERE event_type = 'BUY_PRODUCT') AS buys FROM ev JOIN cast_cur c USING (product_id) "
    "WHERE c.category IS NOT NULL GROUP BY c.category"
)

EVENTS_BY_TYPE_SQL = R.with_(R.EVENTS) + (
    "SELECT event_id, 'view' AS selection, user_id, product_id FROM ev WHERE event_type = 'VIEW_PRODUCT' UNION ALL "
    "SELECT event_id, 'buy', user_id, product_id FROM ev WHERE event_type = 'BUY_PRODUCT' UNION ALL "
    "SELECT event_id, 'not_buy', user_id, product_id FROM ev WHERE event_type IS DISTINCT FROM 'BUY_PRODUCT'"
)

PURCHASE_EVENTS_SQL = R.with_(R.EVENTS) + "SELECT * FROM ev WHERE purchase_id IS NOT NULL"

CATEGORY_CONVERSION_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST) + (
    "SELECT c.category, CAST(date_trunc('month', ev.timestamp) AS DATE) AS month, "
    "count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS views, "
    "count(*) FILTER (WHERE event_type = 'BUY_PRODUCT') AS buys, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS viewers, "
    "count(DISTINCT user_id) FILTER (WHERE event_type = 'BUY_PRODUCT') AS buyers, "
    "CASE WHEN count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') > 0 THEN "
    "count(*) FILTER (WHERE event_type = 'BUY_PRODUCT') / count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') "
    "END AS conversion FROM ev JOIN cast_cur c USING (product_id) WHERE c.category IS NOT NULL GROUP BY ALL"
)

_EVENT_KEYS = ("user_id", "product_id", "session_id", "event_id")


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each kind of referential-integrity and key-repetition violation.

    The offending ids of every check are written to `offenders` (check, id).
    """
    out = resolve_out_dir(spark, "integrity_audit", out_dir)
    offenders = profiling.integrity_offenders(
        tables.read_events(spark, data_dir), tables.read_catalog(spark, data_dir), tables.read_users(spark, data_dir)
    )
    written = write_and_reload(offenders, sub(out, "offenders"))
    return profiling.integrity_counts(written)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, type and non-null count of the four raw tables."""
    parts = [
        profiling.column_completeness(tables.read_events(spark, data_dir), "session_events"),
        profiling.column_completeness(tables.read_catalog(spark, data_dir), "catalog"),
        profiling.column_completeness(tables.read_users(spark, data_dir), "shop_users"),
        profiling.column_completeness(tables.read_requests(spark, data_dir), "rec_requests"),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest and distinct count of product, user and session ids."""
    parts = [
        profiling.key_profile(F.col("product_id"), "catalog.product_id", tables.read_catalog(spark, data_dir)),
        profiling.key_profile(F.col("user_id"), "shop_users.user_id", tables.read_users(spark, data_dir)),
        profiling.key_profile(F.col("session_id"), "session_events.session_id", tables.read_events(spark, data_dir)),
    ]
    return reduce(DataFrame.unionByName, parts)


def uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct beside non-null counts of product names, user names and streets."""
    users = tables.read_users(spark, data_dir)
    parts = [
        profiling.uniqueness(tables.read_catalog(spark, data_dir), "product_name", "catalog.product_name"),
        profiling.uniqueness(users, "name", "shop_users.name"),
        profiling.uniqueness(users, "street", "shop_users.street"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.latest_listings(tables.read_catalog(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of current price and rating."""
    cur = _current(spark, data_dir)
    return profiling.value_range(cur, "price").unionByName(profiling.value_range(cur, "user_rating"))


def distinct_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current category paths, numbered in byte order."""
    return profiling.distinct_paths(_current(spark, data_dir))


def products_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per full category path, largest first."""
    cur = _current(spark, data_dir).where(F.col("category_path").isNotNull())
    return profiling.count_by(cur, "category_path", "products").orderBy(F.desc("products"), "category_path")


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per cast category."""
    return profiling.count_by(curation.castable_products(_current(spark, data_dir)), "category", "products")


def users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users per city, spellings compared exactly."""
    users = curation.unique_users(tables.read_users(spark, data_dir).select("user_id", "city"))
    return profiling.count_by(users, "city", "users")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per calendar day over the whole span, empty days as 0."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["timestamp"])
    return profiling.daily_counts(events)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten events with the smallest event_id."""
    return profiling.first_events(tables.read_events(spark, data_dir), 10)


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (user, product): the long form of the interaction matrix."""
    events = tables.read_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return profiling.interaction_counts(curation.unique_events(events, ["user_id", "product_id"]))


def interaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs over active users times seen products."""
    return profiling.interaction_density(interaction_counts(spark, data_dir))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user, product, session and event ids, estimated by HyperLogLog++."""
    return profiling.approx_distinct_profile(tables.read_events(spark, data_dir), _EVENT_KEYS)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their current product columns and cast category."""
    events = curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("product_id").isNotNull()),
        ["session_id", "timestamp", "user_id", "product_id", "event_type"],
    )
    products = curation.castable_products(_current(spark, data_dir)).select(
        "product_id", "product_name", "price", "user_rating", "category"
    )
    joined = events.join(products, "product_id", "inner")
    return joined.select(
        "event_id", "session_id", "timestamp", "user_id", "product_id", "event_type",
        "product_name", "price", "user_rating", "category",
    )


def category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and buys per cast category."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["product_id", "event_type"])
    return profiling.category_event_counts(events, curation.castable_products(_current(spark, data_dir)))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, buys and everything but buys, each event once per selection."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["user_id", "product_id", "event_type"])
    return profiling.selections_by_type(events)


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry a purchase id, whatever their type."""
    events = tables.read_events(spark, data_dir).where(F.col("purchase_id").isNotNull())
    return curation.unique_events(events)


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly view-to-buy funnel per cast category: views, buys, viewers, buyers, conversion.

    Events are first reduced to (user, product, month) counts, which combine
    map-side; only those rows meet the catalogue. Distinct viewers and buyers
    are counted over users, so they are not summed across products.
    """
    events = curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("product_id").isNotNull()),
        ["user_id", "product_id", "event_type", "timestamp"],
    )
    per_user = events.groupBy(
        "user_id", "product_id", F.trunc(F.to_date("timestamp"), "month").alias("month")
    ).agg(
        F.count_if(F.col("event_type") == "VIEW_PRODUCT").alias("v"),
        F.count_if(F.col("event_type") == "BUY_PRODUCT").alias("b"),
    )
    products = curation.castable_products(_current(spark, data_dir)).select("product_id", "category")
    joined = per_user.join(products, "product_id", "inner")
    agg = joined.groupBy("category", "month").agg(
        F.sum("v").cast("bigint").alias("views"),
        F.sum("b").cast("bigint").alias("buys"),
        F.count_distinct(F.when(F.col("v") > 0, F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(F.col("b") > 0, F.col("user_id"))).alias("buyers"),
    )
    return agg.withColumn(
        "conversion", F.try_divide(F.col("buys").cast("double"), F.col("views").cast("double"))
    )


def interaction_pivot(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each active user's event counts on the popularity model's top products, as columns.

    The column list is the model's n products (at most n), collected once.
    """
    ids = [r["product_id"] for r in popularity_model(spark, data_dir, n=n).orderBy("rank").collect()]
    pairs = interaction_counts(spark, data_dir)
    return profiling.interaction_pivot(pairs, pairs, ids)
