"""Statistics jobs: how users relate to categories, popularity to rating and price,
and how prices and ratings are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, stats
from shoprec.plans import reference_sql as R
from shoprec.sources import tables

PRICE_BANDS_SQL = R.with_(R.CURRENT) + (
    "SELECT 'cheap' AS band, count(*) FILTER (WHERE price < 100) AS products FROM cur UNION ALL "
    "SELECT 'expensive', count(*) FILTER (WHERE price >= 100) FROM cur"
)

CHEAPEST_PRODUCTS_SQL = R.with_(R.CURRENT) + (
    "SELECT product_id, product_name, price FROM cur WHERE price = (SELECT min(price) FROM cur)"
)

PRICE_QUARTILES_SQL = R.with_(
    R.CURRENT,
    "q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, "
    "quantile_cont(price, 0.75) AS q3 FROM cur WHERE price IS NOT NULL)",
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)",
) + (
    "SELECT q1, median, q3, (SELECT min(price) FROM cur, f WHERE price >= lo AND price <= hi) AS low_whisker, "
    "(SELECT max(price) FROM cur, f WHERE price >= lo AND price <= hi) AS high_whisker, "
    "(SELECT count(*) FROM cur, f WHERE price IS NOT NULL AND (price < lo OR price > hi)) AS outliers FROM f"
)

_KIND_COUNTS = (
    "kc AS (SELECT product_id, "
    "count(*) FILTER (WHERE event_type IS DISTINCT FROM 'BUY_PRODUCT') AS view_any, "
    "count(*) FILTER (WHERE event_type IS DISTINCT FROM 'BUY_PRODUCT' AND user_id IS NOT NULL) AS view_n, "
    "count(*) FILTER (WHERE purchase_id IS NOT NULL) AS buy_any, "
    "count(*) FILTER (WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL) AS buy_n "
    "FROM ev WHERE product_id IS NOT NULL GROUP BY product_id)"
)


def _corr_sql(value: str) -> str:
    per_kind = (
        "SELECT 'view' AS kind, kc.view_n AS n, {v} AS x FROM kc JOIN cur USING (product_id) "
        "WHERE kc.view_any > 0 AND cur.{col} IS NOT NULL UNION ALL "
        "SELECT 'buy', kc.buy_n, {v} FROM kc JOIN cur USING (product_id) WHERE kc.buy_any > 0 AND cur.{col} IS NOT NULL"
    )
    col = "user_rating" if value == "rating" else "price"
    v = "round(CAST(cur.user_rating AS DECIMAL(18, 6)), 1)" if value == "rating" else "cur.price"
    rows = per_kind.format(v=v, col=col)
    return R.with_(R.EVENTS, R.CURRENT, _KIND_COUNTS, f"rows AS ({rows})") + (
        "SELECT k.kind, count(rows.kind) AS products, CASE WHEN count(rows.kind) >= 2 AND "
        "stddev_pop(n) > 0 AND stddev_pop(CAST(x AS DOUBLE)) > 0 THEN covar_pop(n, CAST(x AS DOUBLE)) / "
        "(stddev_pop(n) * stddev_pop(CAST(x AS DOUBLE))) END AS r "
        "FROM (VALUES ('view'), ('buy')) k(kind) LEFT JOIN rows USING (kind) GROUP BY k.kind"
    )


POPULARITY_RATING_CORR_SQL = _corr_sql("rating")
POPULARITY_PRICE_CORR_SQL = _corr_sql("price")

USER_CATEGORY_NMI_SQL = R.with_(
    R.EVENTS,
    R.CURRENT,
    R.CAST,
    "lab AS (SELECT 'view' AS kind, 'category' AS level, e.user_id AS a, c.category AS b FROM ev e "
    "JOIN cast_cur c USING (product_id) WHERE e.user_id IS NOT NULL AND e.event_type IS DISTINCT FROM 'BUY_PRODUCT' "
    "AND c.category IS NOT NULL UNION ALL "
    "SELECT 'view', 'path', e.user_id, c.category_path FROM ev e JOIN cast_cur c USING (product_id) "
    "WHERE e.user_id IS NOT NULL AND e.event_type IS DISTINCT FROM 'BUY_PRODUCT' AND c.category_path IS NOT NULL "
    "UNION ALL SELECT 'buy', 'category', e.user_id, c.category FROM ev e JOIN cast_cur c USING (product_id) "
    "WHERE e.user_id IS NOT NULL AND e.purchase_id IS NOT NULL AND c.category IS NOT NULL UNION ALL "
    "SELECT 'buy', 'path', e.user_id, c.category_path FROM ev e JOIN cast_cur c USING (product_id) "
    "WHERE e.user_id IS NOT NULL AND e.purchase_id IS NOT NULL AND c.category_path IS NOT NULL)",
    "nab AS (SELECT kind, level, a, b, count(*)::DOUBLE AS n FROM lab GROUP BY ALL)",
    "na AS (SELECT kind, level, a, sum(n) AS n FROM nab GROUP BY ALL)",
    "nb AS (SELECT kind, level, b, sum(n) AS n FROM nab GROUP BY ALL)",
    "tot AS (SELECT kind, level, sum(n) AS n, count(DISTINCT a) AS ka, count(DISTINCT b) AS kb FROM nab GROUP BY ALL)",
    "mi AS (SELECT nab.kind, nab.level, sum(nab.n / tot.n * ln(tot.n * nab.n / (na.n * nb.n))) AS mi FROM nab "
    "JOIN na USING (kind, level, a) JOIN nb USING (kind, level, b) JOIN tot USING (kind, level) GROUP BY ALL)",
    "ha AS (SELECT na.kind, na.level, -sum(na.n / tot.n * ln(na.n / tot.n)) AS h FROM na "
    "JOIN tot USING (kind, level) GROUP BY ALL)",
    "hb AS (SELECT nb.kind, nb.level, -sum(nb.n / tot.n * ln(nb.n / tot.n)) AS h FROM nb "
    "JOIN tot USING (kind, level) GROUP BY ALL)",
) + (
    "SELECT k.kind, k.level, coalesce(CAST(tot.n AS BIGINT), 0) AS events, CASE WHEN tot.n IS NULL THEN NULL "
    "WHEN tot.ka = 1 AND tot.kb = 1 THEN 1.0 WHEN mi.mi <= 0 THEN 0.0 ELSE mi.mi / ((ha.h + hb.h) / 2) END AS nmi "
    "FROM (VALUES ('view', 'category'), ('view', 'path'), ('buy', 'category'), ('buy', 'path')) k(kind, level) "
    "LEFT JOIN tot USING (kind, level) LEFT JOIN mi USING (kind, level) LEFT JOIN ha USING (kind, level) "
    "LEFT JOIN hb USING (kind, level)"
)

_KINDS = ("view", "buy")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.latest_listings(tables.read_catalog(spark, data_dir))


def _kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product_id, kind, any_events, events): per product and kind, counted map-side.

    'view' is any event that is not a buy by type (null type included); 'buy'
    is any event with a purchase id. `events` counts those with a user.
    """
    ev = curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("product_id").isNotNull()),
        ["user_id", "product_id", "event_type", "purchase_id"],
    )
    is_view = ~F.col("event_type").eqNullSafe(F.lit("BUY_PRODUCT"))
    is_buy = F.col("purchase_id").isNotNull()
    has_user = F.col("user_id").isNotNull()
    per = ev.groupBy("product_id").agg(
        F.count_if(is_view).alias("view_any"),
        F.count_if(is_view & has_user).alias("view_n"),
        F.count_if(is_buy).alias("buy_any"),
        F.count_if(is_buy & has_user).alias("buy_n"),
    )
    return per.select(
        "product_id",
        F.inline(
            F.array(
                F.struct(F.lit("view").alias("kind"), F.col("view_any").alias("any_events"), F.col("view_n").alias("events")),
                F.struct(F.lit("buy").alias("kind"), F.col("buy_any").alias("any_events"), F.col("buy_n").alias("events")),
            )
        ),
    ).where(F.col("any_events") > 0)


def _correlation(spark: SparkSession, data_dir: str, value) -> DataFrame:
    counts = _kind_counts(spark, data_dir)
    cur = _current(spark, data_dir).select("product_id", value.alias("x")).where(F.col("x").isNotNull())
    joined = counts.join(cur, "product_id", "inner")
    per_kind = joined.groupBy("kind").agg(
        F.count(F.lit(1)).alias("products"), stats.pearson(F.col("events").cast("double"), F.col("x")).alias("r")
    )
    kinds = spark.createDataFrame([(k,) for k in _KINDS], "kind string")
    return kinds.join(F.broadcast(per_kind), "kind", "left").select(
        "kind", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "r"
    )


def popularity_rating_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of views, and of buys, per product with its rating rounded to 0.1."""
    return _correlation(spark, data_dir, F.round(F.col("user_rating"), 1))


def popularity_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of views, and of buys, per product with its price."""
    return _correlation(spark, data_dir, F.col("price"))


def user_category_nmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NMI of user and category for views and buys, on cast categories and full paths.

    Events are first counted per (user, product, kind); only those pairs meet
    the catalogue, and the contingency tables are sums of the pair counts. Each
    step over a long log is dealt to more tasks, so that none needs more memory.
    """
    complete = tables.read_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    tasks = curation.tasks_for(complete)
    ev = curation.unique_events(complete, ["user_id", "product_id", "event_type", "purchase_id"])
    pairs = curation.dealt(ev, tasks, "user_id", "product_id").groupBy("user_id", "product_id").agg(
        F.count_if(~F.col("event_type").eqNullSafe(F.lit("BUY_PRODUCT"))).alias("views"),
        F.count_if(F.col("purchase_id").isNotNull()).alias("buys"),
    )
    products = curation.with_category(_current(spark, data_dir)).select("product_id", "category", "category_path")
    joined = curation.dealt(pairs, tasks, "product_id").join(products, "product_id", "inner")

    def entry(kind: str, level: str, label: str, w: str):
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(level).alias("level"), F.col(label).alias("label"), F.col(w).alias("w")
        )

    labelled = curation.dealt(joined.drop("product_id"), tasks, "user_id").select(
        "user_id",
        F.inline(
            F.array(
                entry("view", "category", "category", "views"),
                entry("view", "path", "category_path", "views"),
                entry("buy", "category", "category", "buys"),
                entry("buy", "path", "category_path", "buys"),
            )
        ),
    ).where(F.col("label").isNotNull() & (F.col("w") > 0))
    nmi = stats.normalized_mutual_information(labelled, ["kind", "level"], "user_id", "label", weight="w")
    grid = spark.createDataFrame(
        [("view", "category"), ("view", "path"), ("buy", "category"), ("buy", "path")], "kind string, level string"
    )
    return grid.join(F.broadcast(nmi), ["kind", "level"], "left").select(
        "kind", "level", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "nmi"
    )


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel densities of price, price per band, and rating on 200 points."""
    cur = _current(spark, data_dir)
    p, r = F.col("price"), F.col("user_rating")
    values = cur.select(
        F.inline(
            F.array(
                F.struct(F.lit("price").alias("series"), p.alias("v")),
                F.struct(F.lit("price_cheap").alias("series"), F.when(p < 100, p).alias("v")),
                F.struct(F.lit("price_expensive").alias("series"), F.when(p >= 100, p).alias("v")),
                F.struct(F.lit("rating").alias("series"), r.alias("v")),
            )
        )
    ).where(F.col("v").isNotNull())
    return stats.kernel_density(values, "series", "v", 200)


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of current prices."""
    return stats.box_summary(_current(spark, data_dir), "price")


def price_bands(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Products below and at-or-above a price threshold; a null price is in no band."""
    cur = _current(spark, data_dir)
    counts = cur.agg(
        F.count_if(F.col("price") < threshold).alias("cheap"),
        F.count_if(F.col("price") >= threshold).alias("expensive"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("cheap").alias("band"), F.col("cheap").alias("products")),
                F.struct(F.lit("expensive").alias("band"), F.col("expensive").alias("products")),
            )
        )
    )


def cheapest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current product tied at the lowest price."""
    cur = _current(spark, data_dir)
    low = cur.agg(F.min("price").alias("low"))
    return cur.crossJoin(F.broadcast(low)).where(F.col("price") == F.col("low")).select(
        "product_id", "product_name", "price"
    )
