"""How filters interact: what each one removes in every order in which they can run.

Each document is reduced to the set of filters that it fails. Documents with equal
sets are counted together, and these few counts give the result of any order, as a
filter removes exactly the documents that fail it and none before it.

One filter removes texts that occur earlier in the corpus. A counting Bloom filter
finds texts that are certainly unique: every text adds one to a few counters, chosen
by its hash, and a text with a counter that stayed at one has no copy. Only the
others are shuffled, and compared in full.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Counters that each text adds to.
HASHES = 3

#: Counters for each text, and the most there are. They are broadcast as one bit each, so 128 MB at most;
#: with more than a few hundred million texts, more of the unique ones are compared in full.
COUNTERS_PER_TEXT = 8
MOST_COUNTERS = 1 << 30

#: Bits in each block that `bitmap_construct_agg` makes.
_BLOCK = 1 << 15


def word_sequences(text: Column) -> Column:
    """The words between ASCII blanks."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def text_filters(text: Column) -> dict[str, Column]:
    """Common quality filters: the condition under which each one removes a text."""
    words = F.size(word_sequences(text))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "short": words < 100,
        "repetitive": 100 * F.size(F.array_distinct(word_sequences(text))) < 80 * words,
        "capitals": 100 * capitals > 10 * F.char_length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def _counters(digest: Column, n: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(j)), F.lit(n)) for j in range(HASHES)]


def possible_repeats(digests: DataFrame, digest: str = "digest"):
    """A function that tells, for a column of 64-bit text hashes, which texts may occur more than once.

    `digests` has one row per text. A text that does occur twice is never missed.
    """
    n = max(_BLOCK, min(MOST_COUNTERS, 1 << (COUNTERS_PER_TEXT * digests.count()).bit_length()))
    counts = digests.select(F.explode(F.array(*_counters(F.col(digest), n))).alias("counter")).groupBy("counter").count()
    blocks = (
        counts.where("count > 1")
        .groupBy((F.col("counter") / _BLOCK).cast("int").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("counter") % _BLOCK).alias("bits"))
    )
    bitmap = np.zeros((n // _BLOCK, _BLOCK // 8), np.uint8)
    for row in blocks.collect():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def repeated(*counters: pd.Series) -> pd.Series:
        bits = shared.value
        found = np.ones(len(counters[0]), bool)
        for counter in counters:
            places = counter.to_numpy()
            found &= (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return lambda hashes: repeated(*_counters(hashes, n))


def failed_filters(
    documents: DataFrame, filters: Mapping[str, Column], part: Column, copies: str | None = None
) -> DataFrame:
    """doc_id, part and failed: the names of the filters that remove a document, joined.

    `documents` has doc_id, text and what `filters` and `part` read. Names are
    single letters. The filter named `copies` removes texts that a smaller doc_id
    has as well. Null texts count as empty. Rows that repeat a doc_id and text are
    one document to that filter, and a row without a doc_id has no earlier copy.
    """
    run = new_run_dir(documents.sparkSession, "filter_audit")
    text = F.coalesce("text", F.lit(""))
    failed = F.concat(*[F.when(F.coalesce(c, F.lit(False)), name).otherwise("") for name, c in filters.items()])
    marks = documents.select("doc_id", part.alias("part"), failed.alias("failed"), F.xxhash64(text).alias("digest"))
    if copies is None:
        return marks.drop("digest")
    marks = write_and_reload(marks, sub(run, "marks"))
    repeated = possible_repeats(marks)
    first = (
        documents.select("doc_id", text.alias("text"))
        .where(F.col("doc_id").isNotNull() & repeated(F.xxhash64("text")))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("digest"), F.lit(True).alias("is_first"))
    )
    joined = marks.withColumn("repeated", repeated(F.col("digest"))).join(first, ["doc_id", "digest"], "left")
    later = F.col("repeated") & F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return joined.select("doc_id", "part", F.concat("failed", F.when(later, copies).otherwise("")).alias("failed"))


def filter_orders(failed: DataFrame, names: str, groups: Mapping[str, Column] | None = None) -> DataFrame:
    """What every filter does at its place in every order of `names`, per part.

    `failed` has part and failed, and what `groups` reads: named conditions whose
    documents are counted apart when they are removed. Returns part, filter_order, step,
    kept, removed, redundant (documents that an earlier filter took already),
    unique_fails (that no other filter removes), one `<group>_lost` for each group
    and shapley (removed, summed over all orders). An empty table gives no rows.
    """
    groups = groups or {}
    sums = {g: F.count_if(condition) for g, condition in groups.items()}
    counts = failed.groupBy("part", "failed").agg(F.count("*").alias("n"), *[c.alias(f"n_{g}") for g, c in sums.items()])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("passed", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') = failed"))
        .withColumn("fails", F.expr("contains(failed, filter)"))
    )

    def total(condition: str, n: str = "n") -> Column:
        return F.sum(F.expr(f"if({condition}, {n}, 0L)"))

    found = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("passed and not fails").alias("kept"),
        total("passed and fails").alias("removed"),
        total("fails and not passed").alias("redundant"),
        total("failed = filter").alias("unique_fails"),
        *[total("passed and fails", f"n_{g}").alias(f"{g}_lost") for g in groups],
    )
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return found.withColumn("shapley", over_orders).drop("filter")
