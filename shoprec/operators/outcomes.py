"""What became of recommendations that were shown: visits that followed them, and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Standard errors on either side of a difference in a 95% interval.
WIDTH = 1.96


def first_shown(served: DataFrame) -> DataFrame:
    """(session_id, product_id, shown_at): when a visit was first shown a product.

    One row per visit and product, combined before the shuffle, is all that is
    needed to tell whether something happened after a recommendation.
    """
    shown = served.where(F.col("session_id").isNotNull()).select(
        "session_id", "served_at", F.explode("recommendations").alias("product_id")
    )
    return shown.where(F.col("product_id").isNotNull()).groupBy("session_id", "product_id").agg(
        F.min("served_at").alias("shown_at")
    )


def visit_outcomes(served: DataFrame, events: DataFrame) -> DataFrame:
    """(session_id, model, success) for each visit that one model answered.

    A visit succeeds if a product was clicked or bought after it was shown.
    Responses without a session or model don't count, and neither do visits whose
    responses name different models.
    """
    served = served.where(F.col("session_id").isNotNull() & F.col("model").isNotNull())
    visits = served.groupBy("session_id").agg(F.min("model").alias("model"), F.max("model").alias("other"))
    last_seen = events.where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    last_seen = last_seen.groupBy("session_id", "product_id").agg(F.max("timestamp").alias("seen_at"))
    followed = first_shown(served).join(last_seen, ["session_id", "product_id"]).where("seen_at > shown_at")
    followed = followed.select("session_id").distinct().withColumn("followed", F.lit(True))
    return visits.where("model = other").join(followed, "session_id", "left").select(
        "session_id", "model", F.col("followed").isNotNull().alias("success")
    )


def compare_with_control(outcomes: DataFrame, control: str) -> DataFrame:
    """One row per model: its share of successful visits, and how that differs from the control's.

    `verdict` is `better` or `worse` where the 95% interval of the difference lies
    on one side of 0, else `open`. The control itself, and every model if no visit
    had the control, has nulls there.
    """
    rates = outcomes.groupBy("model").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("success").alias("successes")
    ).withColumn("success_rate", F.col("successes") / F.col("visits"))
    # An aggregate without keys has one row even where the control is missing.
    base = rates.agg(F.max(F.when(F.col("model") == control, F.struct("success_rate", "visits"))).alias("control"))

    def variance(rate: str, visits: str):
        return F.col(rate) * (1 - F.col(rate)) / F.col(visits)

    error = F.sqrt(variance("success_rate", "visits") + variance("control.success_rate", "control.visits"))
    compared = (
        rates.crossJoin(F.broadcast(base))
        .withColumn("difference", F.when(F.col("model") != control, F.col("success_rate") - F.col("control.success_rate")))
        .withColumn("low", F.col("difference") - WIDTH * error)
        .withColumn("high", F.col("difference") + WIDTH * error)
    )
    verdict = F.when(F.col("low") > 0, "better").when(F.col("high") < 0, "worse").when(F.col("low").isNotNull(), "open")
    return compared.withColumn("verdict", verdict).drop("control")


def purchases(events: DataFrame) -> DataFrame:
    """(product_id, session_id, bought_at, discount): each purchase once, as its earliest event tells it.

    A double-clicked buy repeats its purchase_id; a buy without one is a purchase
    of its own. Discounts are in percent, 0 where none is given.
    """
    buys = events.where((F.col("event_type") == "BUY_PRODUCT") & F.col("product_id").isNotNull())
    own = F.when(F.col("purchase_id").isNull(), F.col("event_id")).alias("own_id")
    first = F.min(F.struct("timestamp", "event_id", "session_id", "offered_discount")).alias("first")
    return buys.groupBy("product_id", "purchase_id", own).agg(first).select(
        "product_id",
        "first.session_id",
        F.col("first.timestamp").alias("bought_at"),
        F.coalesce("first.offered_discount", F.lit(0)).alias("discount"),
    )


def price_periods(catalog: DataFrame) -> DataFrame:
    """(product_id, price, since, until): the time in which each listing's price held, `until` excluded.

    The first listing also covers the time before it, and the last one never ends;
    those bounds are null.
    """
    listings = catalog.groupBy("product_id", "listed_at").agg(F.max("price").alias("price"))
    order = Window.partitionBy("product_id").orderBy("listed_at")
    earlier = F.lag("listed_at").over(order)
    return listings.select(
        "product_id",
        "price",
        F.when(earlier.isNotNull(), F.col("listed_at")).alias("since"),
        F.lead("listed_at").over(order).alias("until"),
    )


def sales_after_recommendations(bought: DataFrame, periods: DataFrame, castable: DataFrame, shown: DataFrame) -> DataFrame:
    """Purchases and their worth per month and category, and those of products that the visit had been shown before.

    `bought`, `periods` and `shown` come from `purchases`, `price_periods` and
    `first_shown`. Each purchase lies in one price period of its product at most.
    Without a price it is worth 0.
    """
    at = F.col("bought_at")
    in_force = (F.col("since").isNull() | (at >= F.col("since"))) & (F.col("until").isNull() | (at < F.col("until")))
    periods = periods.withColumnRenamed("product_id", "priced_id")
    priced = bought.join(periods, (F.col("product_id") == F.col("priced_id")) & in_force, "left")
    worth = F.coalesce(F.col("price") * (1 - F.col("discount") / 100), F.lit(0.0))
    marked = (
        priced.withColumn("worth", worth)
        .join(castable.select("product_id", "category"), "product_id", "left")
        .join(shown, ["session_id", "product_id"], "left")
    )
    recommended = F.coalesce(F.col("shown_at") < at, F.lit(False))
    return marked.groupBy(F.trunc(at.cast("date"), "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("worth").alias("sales"),
        F.count_if(recommended).alias("recommended_purchases"),
        F.sum(F.when(recommended, F.col("worth")).otherwise(0.0)).alias("recommended_sales"),
    )
