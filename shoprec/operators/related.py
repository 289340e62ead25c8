"""Products that are looked at in the same visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.operators.ranking import rank_within
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Pairs of products counted in one task, about; its memory holds each different one once.
PAIRS_PER_TASK = 2_000_000


def related_products(events: DataFrame, n: int = 10) -> DataFrame:
    """(product_id, rank, related_product_id, sessions, similarity): the n most alike products of each.

    Similarity is the number of visits with both products over the number with
    either. Every pair of products in a visit is counted. Pairs are many more than
    events, so they are never shuffled: each product gets the lists of its visits,
    which also say how often each product is visited, and the pairs are made,
    counted and ranked where these lists arrive. Ties break by ascending id.
    """
    spark = events.sparkSession
    folder = new_run_dir(spark, "related_products")
    contents = write_and_reload(events.select("session_id", "product_id").distinct(), sub(folder, "contents"))
    visits = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("visits"))
    # A product's place by id and its visits make one number, as the lists take most of the room in the shuffle.
    number = F.shiftleft("place", 32).bitwiseOR(F.col("visits")).alias("product")
    products = rank_within(visits, [], [F.asc("product_id")], "place").select("product_id", number)
    products = write_and_reload(products, sub(folder, "products"))
    lists = contents.join(products, "product_id").select("session_id", "product").repartition("session_id")
    lists = lists.groupBy("session_id").agg(F.collect_list("product").alias("products"))
    lists = write_and_reload(lists.where(F.size("products") > 1).select("products"), sub(folder, "lists"))
    size = F.size("products").cast("bigint")
    pairs = lists.agg(F.sum(size * (size - 1))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS_PER_TASK))

    seen_in = lists.select(F.explode("products").alias("product"), "products").select(
        "product", F.array_remove("products", F.col("product")).alias("others")
    )
    together = (
        seen_in.repartition(tasks, "product")
        .select("product", F.explode("others").alias("other"))
        .groupBy("product", "other")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    visits_of = [F.col(c).bitwiseAND(F.lit((1 << 32) - 1)) for c in ("product", "other")]
    similarity = F.col("sessions").cast("double") / (visits_of[0] + visits_of[1] - F.col("sessions"))
    best_first = Window.partitionBy("product").orderBy(F.desc("similarity"), "other")
    ranked = together.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best_first))
    related = products.select(F.col("product_id").alias("related_product_id"), F.col("product").alias("other"))
    return ranked.where(F.col("rank") <= n).join(products, "product").join(related, "other").select(
        "product_id", "rank", "related_product_id", "sessions", "similarity"
    )
