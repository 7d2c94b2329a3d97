"""Batch and streaming readers for tables stored as Parquet.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
files). Batch reads let Catalyst prune columns and push filters into the scan;
streaming reads use the declared schema, as a file stream source requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventloom.schemas import FEED_SCHEMAS

FEED_NAMES = ("can_feed", "iis_feed", "sms_feed")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def read_feeds(spark: SparkSession, base_dir: str, names=FEED_NAMES) -> list[DataFrame]:
    """The three telemetry feeds as batch DataFrames, each with its own columns."""
    return [read_feed(spark, base_dir, n) for n in names]


def table_glob(base_dir: str, name: str) -> str:
    # A file stream source watches a folder or a glob. The bracket turns the
    # table path into a glob, which also matches a table stored as one file.
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_feed(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One feed as a stream of appended rows, with its declared schema."""
    reader = spark.readStream.schema(schema or FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(base_dir, name))


def stream_feeds(spark: SparkSession, base_dir: str, names=FEED_NAMES, max_files_per_trigger=None) -> list[DataFrame]:
    return [stream_feed(spark, base_dir, n, max_files_per_trigger=max_files_per_trigger) for n in names]


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(base_dir, name))
