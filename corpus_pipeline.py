"""Turn raw documents into a training mix: one filter after another, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm.decontamination import without_benchmark_texts
from shoprec.llm.language import UNDETERMINED, identify_languages
from shoprec.llm.near_duplicates import keep_one_of_each_group
from shoprec.llm.secret_scan import without_secrets
from shoprec.llm.source_mix import mix_sources, word_count
from shoprec.sources.tables import table_path
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those without text or letters."""
    named = identify_languages(docs).where(F.coalesce("lang_pred", F.lit("")) != UNDETERMINED)
    return named.select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def no_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark, or are little more than one of its short items."""
    return without_benchmark_texts(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), short_share=0.5)


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; n_chars follows the text."""
    cleaned = without_secrets(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how many words of each document enter the mix (`taken`); documents outside it go."""
    return mix_sources(docs.withColumn("size", word_count(F.col("text")))).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("decontamination", no_benchmark_texts),
    ("secrets", no_secrets),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the mix."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), sub(folder, name))
    return docs
