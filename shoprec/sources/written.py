"""Writing a result table and reading it back.

Reading back what was written cuts the lineage: later steps, and a retry after
a lost executor, start from the shared files instead of recomputing the plan.
It also fixes nondeterministic columns (such as response ids) to one value.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write `df` as Parquet at `path`; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def _shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a write's shuffle files as soon as it has ended, not when memory runs low."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def write_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path` and return the written table."""
    with _shuffle_files_released(df.sparkSession):
        write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark's writers see them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside `path`, sorted; none if it does not exist."""
    folder, files = _hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory())


def finished_write(spark: SparkSession, path: str) -> str | None:
    """The folder below `path` in which `write_once` finished, or None.

    Spark marks a finished write, so what a crash left half-written never counts.
    """
    for name in folder_names(spark, path):
        marker, files = _hadoop_path(spark, sub(path, name, "_SUCCESS"))
        if files.exists(marker):
            return sub(path, name)
    return None


def write_once(df: DataFrame, path: str, made: list[str] | None = None) -> DataFrame:
    """The table kept under `path`, written from `df` only if no earlier write finished.

    A restarted job reuses what its first start wrote (for instance the catalogue
    keys as they stood when a stream started). Every attempt writes to a folder
    of its own, so an interrupted one is neither read nor in the way. A folder that
    this call writes is added to `made`.
    """
    spark = df.sparkSession
    done = finished_write(spark, path)
    if done:
        return spark.read.schema(df.schema).parquet(done)
    attempt = sub(path, f"attempt-{uuid.uuid4().hex}")
    written = write_and_reload(df, attempt)
    if made is not None:
        made.append(attempt)
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    folder, files = _hadoop_path(spark, path)
    files.delete(folder, True)


def write_split(df: DataFrame, path: str, flag: str, values: Sequence[str]) -> dict[str, DataFrame]:
    """Write `df` once, partitioned by the string column `flag`; return each part.

    One pass over the data produces every part (for instance clean rows and
    quarantined rows) instead of one pass per output.
    """
    write_table(df, path, [flag])
    reread = df.sparkSession.read.schema(df.schema).parquet(path)
    return {v: reread.where(F.col(flag) == v).drop(flag) for v in values}


def sub(path: str, *parts: str) -> str:
    return posixpath.join(path, *parts)
