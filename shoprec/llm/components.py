"""Connected components of a link table that is far larger than one machine.

Alternating star contractions: every node hands its larger neighbours to its
smallest neighbour, then its smaller ones, until each component is a star
around its smallest id. A node's neighbours are only ever reduced to their
minimum (combined before the shuffle) and joined back by key, so a hub with
millions of links never lies in one task as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(low, high) -> list:
    return [low.alias("low"), high.alias("high")]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node`, `component`: the smallest node that each node can reach.

    A component's smallest node has no row of its own, nor has a node without
    links. `links` has two BIGINT columns, low < high, without nulls; repeated
    rows are fine. Each round is checkpointed, so a lost executor costs at most
    one round.
    """
    edges = links.toDF("low", "high").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(*_pairs(F.col("high"), F.col("low")))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            both.join(least, "node").where("other > node").select(*_pairs(F.col("least"), F.col("other"))).distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(least, "high")
        small = (
            joined.select(*_pairs(F.col("least"), F.col("high")))
            .union(joined.where("low > least").select(*_pairs(F.col("least"), F.col("low"))))
            .distinct()
        )
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
