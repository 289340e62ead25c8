"""Statistics over events and the catalogue: NMI, correlation, densities, quartiles.

Everything is expressed as aggregations over contingency or per-product tables,
so the event table is touched once and reduced before any join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.operators.ranking import exact_percentiles


def normalized_mutual_information(pairs: DataFrame, keys, a: str, b: str, weight: str | None = None) -> DataFrame:
    """(keys..., events, nmi) per group of `keys` over rows of labels (a, b).

    nmi = I(A;B) / ((H(A) + H(B)) / 2) with empirical probabilities, 1 when
    both labels are constant, and null with no rows. Each row counts once, or
    `weight` times when given, so callers can pass pre-aggregated pairs.

    With S the sum of n * ln(n) over the counts of a grouping, H = ln(N) - S / N,
    and I = H(A) + H(B) - H(A, B). So counts by pair, by a and by b are enough,
    without a join. Where rows of equal `a` already lie together, only the few
    sums by b are shuffled.
    """
    keys = list(keys)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    n_ln_n = F.col("n") * F.ln("n")
    by_pair = pairs.groupBy(*keys, a, b).agg(F.sum(w).alias("n"))
    by_a = by_pair.groupBy(*keys, a).agg(F.sum(n_ln_n).alias("s_ab"), F.sum("n").alias("n"))
    by_b = by_pair.groupBy(*keys, b).agg(F.sum("n").alias("n"))
    of_a = by_a.groupBy(*keys).agg(
        F.sum("n").alias("events"), F.sum("s_ab").alias("s_ab"), F.sum(n_ln_n).alias("s_a"), F.count("*").alias("labels_a")
    )
    of_b = by_b.groupBy(*keys).agg(F.sum(n_ln_n).alias("s_b"), F.count("*").alias("labels_b"))
    names = ("events", "s_ab", "s_a", "labels_a", "s_b", "labels_b")
    sums = of_a.unionByName(of_b, allowMissingColumns=True).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])

    def entropy(s: str) -> Column:
        return F.ln("events") - F.col(s) / F.col("events")

    both = entropy("s_a") + entropy("s_b")
    nmi = F.when((F.col("labels_a") == 1) & (F.col("labels_b") == 1), F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.try_divide(both - entropy("s_ab"), both / 2))
    )
    return sums.select(*keys, F.col("events").cast("bigint").alias("events"), nmi.alias("nmi"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r as an aggregate; null when a side is constant or fewer than two rows.

    Built from population moments with a guarded divide, so constant input gives
    null instead of a division error.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        (F.count(F.lit(1)) >= 2) & (denom > 0), F.try_divide(F.covar_pop(x, y), denom)
    )


def kernel_density(values: DataFrame, series: str = "series", value: str = "v", points: int = 200) -> DataFrame:
    """(series, point, x, density): Gaussian KDE on an evenly spaced grid per series.

    Bandwidth h = s·n^(-1/5) (sample standard deviation s); the grid runs from
    min - 3h to max + 3h. The grid is series × points rows, bounded, so it is
    broadcast; each value meets every grid point of its series and the sums
    combine map-side. Series with fewer than two values or s = 0 have no rows.
    """
    stats = values.groupBy(series).agg(
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("s"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    grid = stats.select(
        series, "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        (F.col("lo") - 3 * F.col("h")).alias("start"),
        ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))).alias("width"),
    ).select(series, "n", "h", "point", (F.col("start") + F.col("width") * F.col("point") / (points - 1)).alias("x"))
    joined = values.where(F.col(value).isNotNull()).join(F.broadcast(grid), series)
    u = (F.col("x") - F.col(value)) / F.col("h")
    kern = F.exp(-0.5 * u * u) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return joined.groupBy(series, "point", "x").agg(F.avg(kern).alias("density")).select(
        series, F.col("point").cast("int").alias("point"), "x", "density"
    )


def box_summary(values: DataFrame, value: str) -> DataFrame:
    """One row (q1, median, q3, low_whisker, high_whisker, outliers) of a column.

    Quartiles interpolate linearly; whiskers are the extreme values within 1.5
    interquartile ranges.
    """
    quartiles = exact_percentiles(values, value, [0.25, 0.5, 0.75])
    q1, median, q3 = (F.lit(q).cast("double") for q in quartiles)
    v, reach = F.col(value).cast("double"), 1.5 * (q3 - q1)
    inside = (v >= q1 - reach) & (v <= q3 + reach)
    return values.agg(
        F.min(F.when(inside, v)).alias("low_whisker"),
        F.max(F.when(inside, v)).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"),
    ).select(q1.alias("q1"), median.alias("median"), q3.alias("q3"), "low_whisker", "high_whisker", "outliers")
