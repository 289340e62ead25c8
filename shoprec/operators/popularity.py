"""The popularity model: products ranked by popularity-weighted rating.

All steps work on one row per product: events are counted first (partial
aggregation map-side, so a hot product never lands whole in one task), and only
the counts meet the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions.scoring import weighted_rating
from shoprec.operators.ranking import rank_within


def product_popularity(events: DataFrame) -> DataFrame:
    """(product_id, events): events per product over one row per event_id."""
    return (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def products_with_popularity(products: DataFrame, popularity: DataFrame) -> DataFrame:
    """Current catalogue rows with `popularity`; products without events drop out."""
    pop = popularity.select("product_id", F.col("events").alias("popularity"))
    return products.join(pop, "product_id", "inner")


def _rated_candidates(products: DataFrame, popularity: DataFrame) -> DataFrame:
    return products_with_popularity(products, popularity).where(
        F.col("user_rating").isNotNull() & (F.col("popularity") >= 1)
    )


def score_priors(products: DataFrame, popularity: DataFrame, quantile: float = 0.8) -> DataFrame:
    """One row (avg_rating, min_popularity) over rated products with events.

    min_popularity is the exact linear-interpolated percentile; its aggregation
    buffer holds one entry per distinct count value, not per product.
    """
    cands = _rated_candidates(products, popularity)
    return cands.agg(
        F.avg("user_rating").alias("avg_rating"),
        F.percentile(F.col("popularity").cast("double"), F.lit(quantile)).alias("min_popularity"),
    )


def scored_products(
    products: DataFrame, popularity: DataFrame, priors: DataFrame | None = None, quantile: float = 0.8
) -> DataFrame:
    """(product_id, popularity, user_rating, score) for products at or above the cut-off.

    The priors are one row, so joining them is a broadcast of a single row.
    """
    cands = _rated_candidates(products, popularity)
    if priors is None:
        priors = score_priors(products, popularity, quantile)
    joined = cands.crossJoin(F.broadcast(priors))
    return joined.where(F.col("popularity") >= F.col("min_popularity")).select(
        "product_id",
        "popularity",
        "user_rating",
        weighted_rating("popularity", "user_rating", "min_popularity", "avg_rating").alias("score"),
    )


def top_products(scored: DataFrame, n: int = 10) -> DataFrame:
    """(rank, product_id, score): the n best scores, ties by product_id.

    The limit runs as a per-partition top-n followed by a merge of at most
    n rows per partition; numbering the n survivors needs no shuffle of the data.
    """
    best = scored.orderBy(F.desc("score"), F.asc("product_id")).limit(n)
    w = Window.orderBy(F.desc("score"), F.asc("product_id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "score"
    )


def category_ranking(scored: DataFrame, castable: DataFrame) -> DataFrame:
    """(category, rank, product_id, score): every scored product ranked in its category.

    There is no limit, so a category may hold most products; the ranking is the
    skew-proof distributed one.
    """
    joined = scored.join(castable.select("product_id", "category"), "product_id", "inner")
    ranked = rank_within(
        joined.select("category", "product_id", "score"),
        ["category"],
        [F.desc("score"), F.asc("product_id")],
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def popularity_threshold(popularity: DataFrame, quantile: float) -> DataFrame:
    """One row `q`: the exact percentile of per-product event counts."""
    return popularity.agg(F.percentile(F.col("events").cast("double"), F.lit(quantile)).alias("q"))


def hot_products(popularity: DataFrame, quantile: float = 0.95) -> DataFrame:
    """(product_id, events) of products strictly above the popularity percentile."""
    q = popularity_threshold(popularity, quantile)
    return popularity.crossJoin(F.broadcast(q)).where(F.col("events") > F.col("q")).drop("q")


def approx_popularity_cutoff(
    products: DataFrame, popularity: DataFrame, quantile: float = 0.8, accuracy: int = 10000
) -> DataFrame:
    """One row (products, min_popularity) with a bounded-rank-error percentile.

    percentile_approx keeps a fixed-size sketch; its rank error is at most
    1/accuracy of the number of products.
    """
    cands = _rated_candidates(products, popularity)
    return cands.agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx(F.col("popularity").cast("double"), F.lit(quantile), F.lit(accuracy)).alias(
            "min_popularity"
        ),
    )
