"""Each user's best products by latent factors, found without scoring every pair.

A user's interest in a product is the inner product of two short vectors, so it
is at most the product of their lengths. Products are therefore offered in chunks,
longest vectors first. A user leaves once no later product can be long enough to
enter the list, which gives exactly the lists of a full comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.operators.ranking import rank_within
from shoprec.sources.written import sub, write_and_reload

#: Products per category in a chunk. A chunk is all that the driver and each task hold of the products.
CHUNK = 1 << 14

#: Scores are multiples of this, so that rounding errors don't decide between equal ones.
STEP = 1e-6

#: Users scored at a time in a task.
_ROWS = 128

_STATE = "user_id bigint, category string, factors array<double>, products array<bigint>, scores array<double>, open boolean"
_NO_PRODUCT = np.iinfo(np.int64).max


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _best(users: np.ndarray, ids: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n best products of each user and their scores, padded; `ids` ascend, so that the smaller one wins a tie."""
    products = np.full((len(users), n), _NO_PRODUCT)
    scores = np.full((len(users), n), -np.inf)
    few = min(n, len(ids))
    for at in range(0, len(users), _ROWS):
        steps = np.rint(users[at : at + _ROWS] @ vectors.T / STEP).astype(np.int64)
        order = steps * len(ids) - np.arange(len(ids))
        top = np.argpartition(-order, few - 1, axis=1)[:, :few]
        products[at : at + _ROWS, :few] = ids[top]
        scores[at : at + _ROWS, :few] = np.take_along_axis(steps, top, axis=1) * STEP
    return products, scores


def _offer(chunk: dict[str, tuple[np.ndarray, np.ndarray]], longest_left: dict[str, float], n: int) -> Callable:
    """A function for `mapInArrow` that merges a chunk of products into the users' lists."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for category, (ids, vectors) in chunk.items():
                rows = pa.Table.from_batches([batch]).filter(pa.compute.equal(batch["category"], category))
                if not len(rows):
                    continue
                columns = {c: rows[c].combine_chunks() for c in rows.column_names}
                users, products, scores = (
                    columns[c].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                    for c in ("factors", "products", "scores")
                )
                new_products, new_scores = _best(users, ids, vectors, n)
                products, scores = np.hstack([products, new_products]), np.hstack([scores, new_scores])
                order = np.lexsort((products, -scores), axis=1)[:, :n]
                products, scores = (np.take_along_axis(a, order, axis=1) for a in (products, scores))
                reach = np.linalg.norm(users, axis=1) * longest_left.get(category, 0.0) + STEP
                columns["open"] = pa.array((scores[:, -1] <= reach) & (category in longest_left))
                columns["products"] = pa.array(list(products), pa.list_(pa.int64()))
                columns["scores"] = pa.array(list(scores), pa.list_(pa.float64()))
                yield from pa.table(columns).to_batches()

    return merge


def personal_lists(users: DataFrame, products: DataFrame, folder: str, n: int = 10, chunk: int = CHUNK) -> DataFrame:
    """(user_id, category, rank, product_id, score): each user's n best products of every category.

    `users` is (user_id, factors) and `products` (product_id, category, factors),
    one row each. Ties break by ascending product_id. A category with fewer than n
    products is listed whole. Every chunk's result is written below `folder`.
    """
    spark = users.sparkSession
    measured = products.select("product_id", "category", "factors", _length("factors").alias("length"))
    placed = rank_within(measured, ["category"], [F.desc("length"), F.asc("product_id")], "place")
    placed = placed.withColumn("chunk", F.floor((F.col("place") - 1) / chunk).cast("int"))
    placed = write_and_reload(placed, sub(folder, "products"))
    longest: dict[int, dict[str, float]] = {}
    for r in placed.groupBy("chunk", "category").agg(F.max("length").alias("length")).collect():
        longest.setdefault(r["chunk"], {})[r["category"]] = r["length"]
    if not longest:
        return spark.createDataFrame([], "user_id bigint, category string, rank int, product_id bigint, score double")

    nothing = [F.array().cast("array<bigint>").alias("products"), F.array().cast("array<double>").alias("scores")]
    categories = F.explode(F.array(*[F.lit(c) for c in sorted(longest[0])])).alias("category")
    left = users.select("user_id", categories, "factors", *nothing, F.lit(True).alias("open"))
    passes = []
    for number in range(len(longest)):
        found = placed.where(F.col("chunk") == number).select("product_id", "category", "factors").toPandas()
        offered = {
            category: (rows["product_id"].to_numpy(), np.stack(rows["factors"].to_numpy()))
            for category, rows in found.sort_values("product_id").groupby("category")
        }
        passes.append(sub(folder, f"lists-{number}"))
        merged = left.mapInArrow(_offer(offered, longest.get(number + 1, {}), n), _STATE)
        left = write_and_reload(merged, passes[-1]).where("open")
        if left.isEmpty():
            break
    entries = F.posexplode(F.arrays_zip("products", "scores")).alias("place", "entry")
    lists = spark.read.schema(_STATE).parquet(*passes).where("not open").select("user_id", "category", entries)
    return lists.where(F.col("entry.products") != int(_NO_PRODUCT)).select(
        "user_id",
        "category",
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("entry.products").alias("product_id"),
        F.col("entry.scores").alias("score"),
    )
