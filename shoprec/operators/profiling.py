"""Data-quality and behaviour profiles of users, products and events.

These replace a notebook's printed summaries and charts with tables. Each
profile is a single aggregation (or a few, unioned), so it runs as partial
aggregation on every partition and a small final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.operators.ranking import rank_within

INTEGRITY_CHECKS = (
    "users_without_events",
    "products_without_events",
    "events_unknown_user",
    "events_unknown_product",
    "events_null_user",
    "events_null_product",
    "repeated_user_ids",
    "repeated_product_ids",
    "repeated_event_ids",
)


def integrity_offenders(events_raw: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """(check, id): every offending id of every integrity check.

    Events count once per event_id. Null keys never match anything. The event
    checks report event ids; the others report the user or product id. Every table
    is read once: events are reduced to one row each, and all user and product keys
    to one row that says where they occur. Only the keys that events name in vain
    are joined back to the events.
    """
    events = events_raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("user_id").alias("user_id"), F.min("product_id").alias("product_id")
    ).checkpoint(eager=True)

    def keys(df: DataFrame, column: str, in_events: bool) -> DataFrame:
        return df.where(F.col(column).isNotNull()).groupBy(F.lit(column).alias("key"), F.col(column).alias("id")).agg(
            F.lit(in_events).alias("in_events"), (F.lit(0) if in_events else F.count(F.lit(1))).cast("bigint").alias("rows")
        )

    sides = [(events, "user_id", True), (events, "product_id", True), (users, "user_id", False), (catalog, "product_id", False)]
    places = reduce(DataFrame.unionByName, [keys(*side) for side in sides]).groupBy("key", "id").agg(
        F.bool_or("in_events").alias("in_events"), F.sum("rows").alias("rows")
    ).checkpoint(eager=True)

    def offending(rows: DataFrame, id_column: str, checks: dict[str, Column]) -> DataFrame:
        failed = F.array_compact(F.array(*[F.when(fails, F.lit(check)) for check, fails in checks.items()]))
        return rows.select(F.explode(failed).alias("check"), F.col(id_column).alias("id"))

    of_user = F.col("key") == "user_id"
    by_key = offending(places, "id", {
        "users_without_events": of_user & ~F.col("in_events"),
        "products_without_events": ~of_user & ~F.col("in_events"),
        "repeated_user_ids": of_user & (F.col("rows") > 1),
        "repeated_product_ids": ~of_user & (F.col("rows") > 1),
    })
    for column in ("user_id", "product_id"):
        unknown = places.where((F.col("key") == column) & (F.col("rows") == 0))
        events = events.join(unknown.select(F.col("id").alias(column), F.lit(True).alias(f"unknown_{column}")), column, "left")
    by_event = offending(events, "event_id", {
        "events_unknown_user": F.col("unknown_user_id"),
        "events_unknown_product": F.col("unknown_product_id"),
        "events_null_user": F.col("user_id").isNull(),
        "events_null_product": F.col("product_id").isNull(),
        "repeated_event_ids": F.col("copies") > 1,
    })
    return by_key.unionByName(by_event)


def integrity_counts(offenders: DataFrame) -> DataFrame:
    """(check, violations) for all nine checks, 0 where nothing violates."""
    spark = offenders.sparkSession
    checks = spark.createDataFrame([(c,) for c in INTEGRITY_CHECKS], "check string")
    counts = offenders.groupBy("check").agg(F.count(F.lit(1)).alias("violations"))
    return checks.join(F.broadcast(counts), "check", "left").select(
        "check", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def column_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, non_null), one row per column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), "_rows", F.inline(entries)).select(
        "table_name", "column_name", "data_type", F.col("_rows").alias("rows"), "non_null"
    )


def key_profile(column: Column, name: str, df: DataFrame) -> DataFrame:
    """(key_column, min_value, max_value, distinct_values) of one key column."""
    return df.agg(
        F.lit(name).alias("key_column"),
        F.min(column).cast("bigint").alias("min_value"),
        F.max(column).cast("bigint").alias("max_value"),
        F.count_distinct(column).alias("distinct_values"),
    )


def uniqueness(df: DataFrame, column: str, name: str) -> DataFrame:
    """(column_name, non_null, distinct_values) of one column, strings compared exactly."""
    return df.agg(
        F.lit(name).alias("column_name"),
        F.count(column).alias("non_null"),
        F.count_distinct(column).alias("distinct_values"),
    )


def value_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(
        F.lit(column).alias("column_name"),
        F.min(column).cast("double").alias("min_value"),
        F.max(column).cast("double").alias("max_value"),
    )


def distinct_paths(products: DataFrame) -> DataFrame:
    """(position, category_path): distinct non-null paths in UTF-8 byte order.

    Spark's default string order is binary UTF-8, so no collation is needed.
    Positions come from the distributed ranking, not a single-task window.
    """
    paths = products.select("category_path").where(F.col("category_path").isNotNull()).distinct()
    ranked = rank_within(paths, [], [F.col("category_path").asc()], rank_col="position")
    return ranked.select("position", "category_path")


def count_by(df: DataFrame, column: str, out: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def daily_counts(events: DataFrame, value: Column | None = None) -> DataFrame:
    """(day, events) for every day from the first to the last event day, gaps as 0.

    `value` optionally counts only some events per day (for instance views);
    the span is always that of all events. The calendar is generated from the
    one-row span and joined with per-day counts, both as small as the span.
    """
    days = events.select(F.to_date("timestamp").alias("day"), *([value.alias("_v")] if value is not None else []))
    per_day = days.groupBy("day").agg(
        (F.count(F.lit(1)) if value is None else F.sum(F.col("_v").cast("bigint"))).alias("events")
    )
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def first_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The n events with the smallest event_id, one row per event_id.

    A per-partition top-m (no shuffle) finds the n-th smallest distinct id; m
    starts at n and doubles only while re-delivered copies crowd the top. The
    result is then a range filter on event_id, which Parquet statistics prune,
    followed by de-duplication of those few rows.
    """
    ids = events.select("event_id").where(F.col("event_id").isNotNull())
    m = n
    while True:
        top = [r["event_id"] for r in ids.orderBy("event_id").limit(m).collect()]
        distinct = sorted(set(top))
        if len(distinct) >= n or len(top) < m:
            break
        m *= 2
    if not distinct:
        return events.limit(0)
    cutoff = distinct[min(n, len(distinct)) - 1]
    return events.where(F.col("event_id") <= F.lit(cutoff)).dropDuplicates(["event_id"])


def selections_by_type(events: DataFrame) -> DataFrame:
    """(event_id, selection, user_id, product_id) for 'view', 'buy' and 'not_buy'.

    One pass: each event carries the array of selections it belongs to, exploded.
    """
    t = F.col("event_type")
    labels = F.array(
        F.when(t == "VIEW_PRODUCT", F.lit("view")),
        F.when(t == "BUY_PRODUCT", F.lit("buy")),
        F.when(~t.eqNullSafe(F.lit("BUY_PRODUCT")), F.lit("not_buy")),
    )
    return events.select(
        "event_id", F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("selection"), "user_id", "product_id"
    )


def category_event_counts(events: DataFrame, castable: DataFrame) -> DataFrame:
    """(category, views, buys): events are reduced per product before meeting the catalogue."""
    per_product = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "VIEW_PRODUCT").alias("v"),
        F.count_if(F.col("event_type") == "BUY_PRODUCT").alias("b"),
    )
    joined = per_product.join(castable.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("b").cast("bigint").alias("buys")
    )


def approx_distinct_profile(events: DataFrame, columns, rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) from HyperLogLog++ sketches, one per column."""
    agg = events.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct")) for c in columns]
    )
    return agg.select(F.inline(entries))


def interaction_counts(events: DataFrame) -> DataFrame:
    """(user_id, product_id, interactions) over one row per event_id."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )


def interaction_density(pairs: DataFrame) -> DataFrame:
    """(pairs, users, products, density) of the interaction matrix."""
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
    )
    return stats.select(
        "pairs", "users", "products",
        F.try_divide(F.col("pairs").cast("double"), (F.col("users") * F.col("products")).cast("double")).alias(
            "density"
        ),
    )


def interaction_pivot(
    pairs: DataFrame, users: DataFrame, product_ids, value: str = "interactions", hits: bool = False
) -> DataFrame:
    """Wide user × product view: one row per user, one 0-filled column per listed product.

    `product_ids` must be a bounded list (it becomes the columns); passing it
    explicitly also spares Spark the job that would discover pivot values.
    Columns are named `product_<id>`. With `hits` they hold 1 where the user met
    the product and null elsewhere, instead of counts.
    """
    ids = [int(p) for p in product_ids]
    wanted = pairs.where(F.col("product_id").isin(ids))
    wide = wanted.groupBy("user_id").pivot("product_id", ids).agg(F.sum(value))
    out = users.select("user_id").distinct().join(wide, "user_id", "left")

    def cell(p: int) -> Column:
        count = F.col(f"`{p}`")
        return F.when(count > 0, F.lit(1)) if hits else F.coalesce(count, F.lit(0))

    return out.select("user_id", *[cell(p).cast("bigint").alias(f"product_{p}") for p in ids])
