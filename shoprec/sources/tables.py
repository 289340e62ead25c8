"""Readers for the raw tables of the shop.

Every reader takes the table's location and applies its declared schema, so the
Parquet scan only reads the columns a job selects and receives its filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoprec import schemas
from shoprec.sources.written import path_exists


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of `<name>.parquet` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table stored as JSON Lines, with its declared schema.

    FAILFAST makes a malformed line an error instead of a row of nulls.
    Timestamps are ISO-8601 local date-times and are read without a time zone.
    """
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).option("mode", "FAILFAST").json(path)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of a folder: `<name>.parquet` or, where there is none, `<name>.jsonl`."""
    lines = os.path.join(data_dir, f"{name}.jsonl")
    if not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, lines):
        return read_json_lines(spark, lines, name)
    return read_table(spark, table_path(data_dir, name), name)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "session_events")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "catalog")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "shop_users")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "rec_requests")


def read_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "served_lists")


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "event_lines")
