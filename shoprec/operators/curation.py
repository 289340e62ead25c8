"""Cleaning the raw tables: one row per key, current listings, category cast.

The raw tables repeat rows: re-delivered events share an event_id, catalogue
rows repeat exactly or relist a product later, and user rows repeat exactly.
Every downstream operator starts from these cleaned views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.category import TARGET_CATEGORIES, cast_category, cast_failure
from shoprec.schemas import CATALOG_COLUMNS

EVENT_TYPES = ("VIEW_PRODUCT", "BUY_PRODUCT")

#: Events among which one task looks for copies, about; its memory holds each of them once.
EVENTS_PER_TASK = 1_000_000


def tasks_for(events: DataFrame) -> int:
    """Among how many tasks a step over all events is dealt, by their number; 1 where Spark's own choice will do."""
    tasks = -(-events.count() // EVENTS_PER_TASK)
    usual = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, usual) if tasks > 1 else 1


def dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """`rows` with equal `keys` together, in as many parts as `tasks_for` found; unchanged if that is 1."""
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def unique_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id; re-delivered copies (same event_id) collapse.

    Select only the needed `columns` so the shuffle carries nothing else.
    Re-delivered copies are identical rows, so collapsing equal rows is the
    same as keeping one row per event_id; it runs as a hash aggregate, and
    filters may be applied before this step. A long log is dealt by event_id to
    more tasks first, so that a task's memory does not grow with the log.
    """
    tasks = tasks_for(events)
    if columns:
        cols = list(dict.fromkeys(["event_id", *columns]))
        events = events.select(*cols)
    return dealt(events, tasks, "event_id").distinct()


def unique_users(users: DataFrame) -> DataFrame:
    """One row per user_id; repeated user rows are exact copies."""
    return users.distinct()


def latest_listings(catalog: DataFrame) -> DataFrame:
    """The current catalogue row per product: the listing with the greatest listed_at.

    An aggregate with `max_by` combines map-side, so a product relisted many
    times never gathers all its rows in one place.
    """
    others = [c for c in CATALOG_COLUMNS if c != "product_id"]
    latest = catalog.groupBy("product_id").agg(
        F.max_by(F.struct(*others), F.col("listed_at")).alias("_row")
    )
    return latest.select("product_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def with_category(
    products: DataFrame, targets: Sequence[str] = TARGET_CATEGORIES
) -> DataFrame:
    """Add `category`, the path's one target category, or null if it does not cast."""
    return products.withColumn("category", cast_category("category_path", targets))


def castable_products(
    products: DataFrame, targets: Sequence[str] = TARGET_CATEGORIES
) -> DataFrame:
    """Current products whose path casts to exactly one category, with `category`."""
    return with_category(products, targets).where(F.col("category").isNotNull())


def path_quarantine(
    products: DataFrame, targets: Sequence[str] = TARGET_CATEGORIES
) -> DataFrame:
    """Current products whose path does not cast, with the path and the reason."""
    return products.select(
        "product_id", "category_path", cast_failure("category_path", targets).alias("reason")
    ).where(F.col("reason").isNotNull())


def event_failure_reason(
    events: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Add `reason`, the first check an event fails, or null for a usable event.

    Checks in order: missing_user, missing_product, missing_type, bad_type,
    unknown_product (no catalogue row at all), unknown_user (no user row).
    The key lookups are left joins against one row per known key; a hot key on
    the event side is split by adaptive skew-join handling.
    """
    known_products = catalog.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    flagged = events.join(known_products, "product_id", "left").join(known_users, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(F.col("event_type").isNull(), F.lit("missing_type"))
        .when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("bad_type"))
        .when(F.col("_known_product").isNull(), F.lit("unknown_product"))
        .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
    )
    return flagged.withColumn("reason", reason).drop("_known_product", "_known_user")
