"""Segment-level ranking: what each user segment interacts with, per category.

Operators take the segment assignment (user_id, group_id) as a table, so they
work the same for a learned clustering and for a fixed rule. Events are always
reduced to (user, product) counts before they meet the assignment, so a heavy
user contributes one row per product, not one per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions.category import TARGET_CATEGORIES
from shoprec.operators.ranking import rank_within


def modulo_assignment(users: DataFrame, segments: int = 8) -> DataFrame:
    """(user_id, group_id) with group_id = user_id mod `segments`, one row per user.

    A fixed rule that stands in for a learned clustering when ranking, serving
    and evaluation are to be checked independently of the clustering.
    """
    return (
        users.select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .select("user_id", F.pmod(F.col("user_id"), F.lit(segments)).cast("int").alias("group_id"))
    )


def tag_events(events: DataFrame, assignment: DataFrame) -> DataFrame:
    """Events with their user's group_id; users without a segment drop out."""
    return events.join(assignment, "user_id", "inner")


def segment_activity(pairs: DataFrame, assignment: DataFrame) -> DataFrame:
    """(group_id, product_id, activities) for every segment × every product seen.

    `pairs` is (user_id, product_id, interactions). A segment's activity on a
    product is the sum over its users; products the segment never touched get
    0, as long as some user touched them. The grid is segments × products, and
    the segment list is at most the number of segments, so it is broadcast.
    """
    tagged = pairs.join(assignment, "user_id", "inner")
    sums = tagged.groupBy("group_id", "product_id").agg(F.sum("interactions").alias("activities"))
    segments = tagged.select("group_id").distinct()
    products = pairs.select("product_id").distinct()
    grid = products.crossJoin(F.broadcast(segments))
    return grid.join(sums, ["group_id", "product_id"], "left").select(
        "group_id", "product_id", F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities")
    )


def segment_top_products(pairs: DataFrame, assignment: DataFrame, castable: DataFrame, n: int = 10) -> DataFrame:
    """(group_id, category, rank, product_id, activities): top n per segment and category.

    `pairs` is (user_id, product_id, interactions). Ties break by ascending
    product_id. Where a segment touched fewer than n products of a category, the
    list is filled up with the smallest ids of products that other segments saw.
    Only a category's n smallest ids can be needed for that: each of them that the
    segment touched is in its list already. So the few candidates per category are
    added to what the segments did touch, and no segment is paired with all products.
    """
    listed = castable.select("product_id", "category").where(F.col("category").isNotNull())
    tagged = pairs.join(assignment, "user_id", "inner")
    touched = tagged.groupBy("group_id", "product_id").agg(F.sum("interactions").cast("bigint").alias("activities"))
    best = Window.partitionBy("group_id", "category").orderBy(F.desc("activities"), F.asc("product_id"))
    top = touched.join(listed, "product_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)

    smallest = Window.partitionBy("category").orderBy("product_id")
    seen = pairs.select("product_id").distinct().join(listed, "product_id")
    fill = seen.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= n).drop("place")
    categories = F.explode(F.array(*[F.lit(c) for c in TARGET_CATEGORIES])).alias("category")
    untouched = tagged.select("group_id").distinct().select("group_id", categories).join(F.broadcast(fill), "category")

    columns = ["group_id", "category", "product_id"]
    candidates = top.select(*columns, "activities").unionByName(
        untouched.select(*columns, F.lit(0).cast("bigint").alias("activities"))
    )
    ranked = candidates.groupBy(*columns).agg(F.max("activities").alias("activities")).withColumn(
        "rank", F.row_number().over(best)
    )
    return ranked.where(F.col("rank") <= n).select(
        "group_id", "category", F.col("rank").cast("int").alias("rank"), "product_id", "activities"
    )


def user_profiles(counts: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Per (user, category), products whose count reaches the pair's percentile.

    `counts` is (user_id, category, product_id, interactions). The percentile
    (linear interpolation) covers only products the user touched. It is a
    grouped aggregate whose buffer holds one entry per distinct count, combined
    map-side, and is joined back by key, so a heavy user's category is never
    gathered into one task.
    """
    cut = counts.groupBy("user_id", "category").agg(
        F.percentile(F.col("interactions").cast("double"), F.lit(quantile)).alias("_p")
    )
    return counts.join(cut, ["user_id", "category"]).where(F.col("interactions") >= F.col("_p")).select(
        "user_id", "category", "product_id", F.col("interactions").cast("bigint").alias("interactions")
    )


def segment_profile_ranking(profiles: DataFrame, assignment: DataFrame) -> DataFrame:
    """(group_id, category, rank, product_id, interactions), summed over members, no limit.

    Only products some member kept are ranked (no zero padding). Rankings are
    unlimited, so they use the skew-proof distributed numbering.
    """
    sums = (
        profiles.join(assignment, "user_id", "inner")
        .groupBy("group_id", "category", "product_id")
        .agg(F.sum("interactions").cast("bigint").alias("interactions"))
    )
    ranked = rank_within(
        sums, ["group_id", "category"], [F.desc("interactions"), F.asc("product_id")], rank_col="rank"
    )
    return ranked.select(
        "group_id", "category", F.col("rank").cast("int").alias("rank"), "product_id", "interactions"
    )


def ranked_arrays(lists: DataFrame, keys, value: str = "product_id", extra: str | None = None) -> DataFrame:
    """Collapse ranked rows to one array per key, in rank order.

    Returns (keys..., recommendations[, counts]) where counts holds `extra`.
    """
    fields = ["rank", value] + ([extra] if extra else [])
    entries = F.array_sort(F.collect_list(F.struct(*fields)))
    aggs = [F.transform(entries, lambda e: e[value]).alias("recommendations")]
    if extra:
        aggs.append(F.transform(entries, lambda e: e[extra]).alias("counts"))
    return lists.groupBy(*keys).agg(*aggs)
