"""Ranking and exact percentiles that hold up when one group is huge.

A window `row_number()` sends every row of a group to one task. That is fine
for bounded groups (a session window of three rows, a top ten per segment,
which Spark pre-limits before the shuffle), but not for an unlimited ranking
where one key can hold a third of all rows. `rank_within` therefore sorts all
rows by range partitioning, numbers them inside each sorted partition, and
shifts the numbers by offsets per partition and group, computed from a small
table of block counts. That costs one range shuffle, one checkpoint write and
one join, and no task ever holds more than its range partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    cond = reduce(lambda a, b: a & b, conds)
    joined = left.join(right, cond, "inner")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def rank_in_small_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str,
                 size_col: str | None) -> DataFrame:
    """Add a 1-based row number per group, and its row count as `size_col`, in one shuffle.

    A group lies in one task, so this is for groups that stay small by nature, such as visits.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    if size_col:
        out = out.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group of `keys`, in `order`, for groups of any size.

    `order` must be a total order within each group (end it with a unique
    column) for the numbering to be deterministic. With `size_col`, the group's
    row count is added too. No keys means one global numbering.

    The sorted, tagged rows are checkpointed once (to the cluster's checkpoint
    folder): range bounds come from sampling, so two evaluations of the same
    plan could place rows differently, and both the block counts and the final
    join must see the same placement. The checkpoint also cuts the lineage.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__rid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__rid", _ROW_BITS))
        .withColumn("__row", F.col("__rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("__rid")
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy("__part", *keys).agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if size_col:
        blocks = blocks.withColumn(size_col, F.sum("__n").over(Window.partitionBy(*keys)))
    out = _null_safe_join(tagged, blocks, ["__part", *keys])
    out = out.withColumn(
        rank_col, (F.col("__before") + F.col("__row") - F.col("__first") + 1).cast("bigint")
    )
    return out.drop("__part", "__row", "__first", "__n", "__before")


def exact_percentiles(
    df: DataFrame, value_col: str, probs: Sequence[float], bins: int = 1024
) -> list[float | None]:
    """The linearly interpolated percentile of each probability; None without values.

    The values next to each percentile are found by counting: each pass counts the
    values in `bins` equal parts of the ranges that still hold a wanted one, and goes
    on with the part that it lies in, until that holds one value, however often it
    occurs. So nothing is sorted or shuffled but the counts. Nulls and values that
    are not finite are ignored.
    """
    vals = df.select(F.col(value_col).cast("double").alias("v")).where(F.abs("v") < float("inf")).persist()
    n, low, high = vals.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not n:
        vals.unpersist()
        return [None] * len(probs)
    positions = [p * (n - 1) for p in probs]
    # Per wanted place (from 0): the range that holds it, and how many values lie before that range.
    within = {place: (low, high, 0) for x in positions for place in (math.floor(x), math.ceil(x))}
    while open_ranges := sorted({r for r in within.values() if r[0] < r[1]}):
        part = F.lit(None).cast("struct<range:int,bin:int>")
        for i, (first, last, _) in enumerate(open_ranges):
            place = F.floor((F.col("v") - F.lit(first)) / F.lit(last - first) * bins)
            found = F.struct(F.lit(i).alias("range"), F.least(place, F.lit(bins - 1)).cast("int").alias("bin"))
            part = F.when(F.col("v").between(first, last), found).otherwise(part)
        counts = vals.select("v", part.alias("part")).where("part is not null").groupBy("part").agg(
            F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        before = {i: r[2] for i, r in enumerate(open_ranges)}
        narrower = {r: [] for r in open_ranges}
        for row in sorted(counts.collect(), key=lambda r: r["part"]):
            i = row["part"]["range"]
            narrower[open_ranges[i]].append((row["low"], row["high"], before[i]))
            before[i] += row["n"]
        for place, r in within.items():
            if r in narrower:
                within[place] = [x for x in narrower[r] if x[2] <= place][-1]
    vals.unpersist()
    at = {place: r[0] for place, r in within.items()}
    return [at[math.floor(x)] + (x - math.floor(x)) * (at[math.ceil(x)] - at[math.floor(x)]) for x in positions]
