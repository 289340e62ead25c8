"""Token totals by source, language and tokenizer version, kept by signed changes.

A change adds a document's tokens, takes them back, or replaces an earlier count.
Each batch of changes is summed up to one row per group and written to a folder
of its own; the totals are the sum over all batches. A batch that is committed
again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoprec.llm.word_arrays import pieces
from shoprec.sources.written import finished_write, folder_names, sub, write_once

GROUP = ("source", "lang", "tokenizer_version")


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` by `n_tokens`, counted with the tokenizer file at `tokenizer_path`.

    The file is read once, on the driver, and sent to the executors. A null text
    has no tokens. Strings of special tokens inside a text count as ordinary text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_tokens")]
    rows = documents.select("text", F.struct(*others).alias("others"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True
        for batch in pieces(batches):
            counts = [len(tokenizer.encode(x, add_special_tokens=False)) if x else 0 for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(counts, pa.int64())], names=["others", "n_tokens"])

    counted = rows.mapInArrow(count, f"others {rows.schema['others'].dataType.simpleString()}, n_tokens bigint")
    return counted.select("others.*", "n_tokens")


def commit_batch(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add one batch of changes to the rollup folder, unless `batch` is already in it.

    `changes` has source, lang, tokenizer_version, n_tokens and old_tokens. An
    insert has no old_tokens, a delete no n_tokens, and a revised count both.
    Null group columns are groups of their own. Only finished batches count: one
    that was cut off is committed by calling this again.
    """
    sums = changes.groupBy(*GROUP).agg(
        (F.count("n_tokens") - F.count("old_tokens")).alias("documents"),
        (F.coalesce(F.sum("n_tokens"), F.lit(0)) - F.coalesce(F.sum("old_tokens"), F.lit(0))).alias("tokens"),
    )
    write_once(sums, sub(rollup, batch))


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """The present documents and tokens of every group that has any left, over all committed batches."""
    kinds = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint"
    batches = [finished_write(spark, sub(rollup, name)) for name in folder_names(spark, rollup)]
    finished = [path for path in batches if path]
    changes = spark.read.schema(kinds).parquet(*finished) if finished else spark.createDataFrame([], kinds)
    return (
        changes.groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
