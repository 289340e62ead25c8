"""Where jobs write their tables.

Jobs write their results (model tables, quarantines, logs, stream checkpoints)
under one shared folder so that any executor can read them back and so that
long lineages are cut by a written table instead of being recomputed. The
folder is the cluster's `spark.checkpoint.dir` unless `spark.shoprec.outputDir`
names another one. Each job run takes a fresh sub-folder, so runs never
overwrite each other.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shoprec.outputDir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, read from the session's configuration."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            f"No shared output folder: set spark.checkpoint.dir or {OUTPUT_DIR_CONF}"
        )
    return posixpath.join(root.rstrip("/"), "shoprec")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`."""
    return posixpath.join(output_root(spark), job, uuid.uuid4().hex)


def resolve_out_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir else new_run_dir(spark, job)
