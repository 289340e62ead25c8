"""The corpus operators, each applied to the tables of a data folder.

Every job takes the session and the folder that holds `documents`, `benchmark`,
`pages` and `conversations` as Parquet, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm.decontamination import benchmark_hits
from shoprec.llm.filter_audit import failed_filters, filter_orders, text_filters
from shoprec.llm.language import identify_languages
from shoprec.llm.near_duplicates import near_duplicate_groups
from shoprec.llm.secret_scan import BASE_RULES, find_secrets
from shoprec.llm.source_mix import mix_sources, word_count
from shoprec.llm.substring_dedup import without_repeated_passages
from shoprec.llm.token_files import read_token_files, write_token_files
from shoprec.llm.url_filter import judge_urls
from shoprec.sources.tables import table_path
from shoprec.sources.written import write_and_reload
from shoprec.workspace import new_run_dir, resolve_out_dir

#: Verdicts for the start of a host and path; the longest one that fits decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items they come from."""
    found = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word sequences agree to 80%, and the one to keep of each."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    named = identify_languages(_table(spark, data_dir, "documents"), training=~held_out)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind it holds, and where all secrets lie."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    kinds = [r.kind for r in BASE_RULES]

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def only(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id",
        *[F.size(only(k)).cast("bigint").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(only(*kinds)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words lie in passages seen earlier, and a digest of the text without them."""
    kept = without_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by URL_RULES and by what they teach about path templates."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES).drop("template")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which sources weigh 1, 2, 3 in turn."""
    sizes = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = write_and_reload(sizes, new_run_dir(spark, "document_sizes"))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def token_places(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, and say where each lies in the files, with a checksum of its ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = resolve_out_dir(spark, "token_files", out_dir)
    write_token_files(_table(spark, data_dir, "documents"), tokenizer_path, out, end_id=1)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language in each order, and how many labelled documents that costs.

    A: short, B: repetitive, C: many capitals, D: symbols, E: occurs earlier.
    """
    documents = _table(spark, data_dir, "documents")
    conditions = text_filters(F.coalesce("text", F.lit("")))
    filters = {letter: conditions[name] for letter, name in zip("ABCD", ("short", "repetitive", "capitals", "symbols"))}
    failed = failed_filters(documents, filters, F.coalesce("lang", F.lit("")), copies="E")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = failed.join(labels, "doc_id", "left")
    return filter_orders(labelled, "ABCDE", {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
