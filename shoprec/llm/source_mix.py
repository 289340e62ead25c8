"""Mix sources to target weights by word count.

Each document gets a random key from a hash. Within a source, documents are
taken in the order of their keys until the source's budget is used up; a budget
above the source's size takes all documents once or more before that.

The cut needs running totals in key order. Keys are split into ranges of about
RANGE_ROWS documents: totals per range are summed up first, and each range then
only adds up its own documents. So no task sees more than a range, even if one
source holds most documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Documents that share a key range, on average.
RANGE_ROWS = 10_000

#: How often a document may be repeated.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; 0 for a null text."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.char_length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame) -> DataFrame:
    """Share out the sources' total size by weight.

    `sources` has one row per source with source_size and weight. Adds `target`:
    no target exceeds MOST_EPOCHS times the source's size, and what that leaves
    over goes to the other sources by weight, until it fits. Only sums reach the
    driver.
    """
    most = F.lit(float(MOST_EPOCHS)) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = -1.0, -1
    while True:
        capped = F.col("weight") * F.lit(per_weight) >= most
        now = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight").cast("double")))
        ).first()
        if now[0] == full or not now[2]:
            return sources.withColumn("target", F.when(capped, most).otherwise(F.col("weight") * F.lit(per_weight)))
        full, per_weight = now[0], (total - (now[1] or 0.0)) / now[2]


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... `cycle`, repeating, over the sources in string order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def mix_sources(documents: DataFrame, cycle: int = 3, seed: int = 0) -> DataFrame:
    """Choose how many words of each document enter the mix.

    `documents` has doc_id, source and size (words), and any other columns but
    those added: source_size, target (both of the source) and taken, the document's
    words in the mix, repeats counted. The document at which a budget runs out
    enters with the words that are left. Null is a source of its own. A
    source without words takes nothing. The same rows give the same result.
    """
    run = new_run_dir(documents.sparkSession, "source_mix")
    # A key that is never null lets the join and the running totals share one shuffle.
    # The rows themselves travel as one column, whatever names they have.
    rows = documents.select("doc_id", "source", "size", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    keyed = rows.withColumns(
        {
            "mix_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "mix_key": F.xxhash64(F.lit(seed), "doc_id", "size"),
        }
    )
    bits = max(0, (documents.count() // RANGE_ROWS).bit_length())
    keyed = keyed.withColumn("mix_range", F.shiftrightunsigned("mix_key", 64 - bits) if bits else F.lit(0).cast("bigint"))

    ranges = write_and_reload(
        keyed.groupBy("mix_source", "source", "mix_range").agg(F.sum("size").alias("range_size")), sub(run, "ranges")
    )
    sources = ranges.groupBy("mix_source", "source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(write_and_reload(cyclic_weights(sources, cycle), sub(run, "sources")))
    earlier = Window.partitionBy("mix_source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .select("mix_source", "mix_range", "range_start")
        .join(targets.select("mix_source", "source_size", "target"), "mix_source")
    )
    order = Window.partitionBy("mix_source", "mix_range").orderBy("mix_key", "doc_id")
    before = F.col("range_start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))
    return (
        keyed.join(starts, ["mix_source", "mix_range"])
        .withColumn("taken", taken.cast("bigint"))
        .select(*[F.col(f"row.`{c}`") for c in documents.columns], "source_size", "target", "taken")
    )
