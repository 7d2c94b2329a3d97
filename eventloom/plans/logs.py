"""Jobs over the merge job's log (``task_log``), each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.render import WINDOW_ROW_MARKER
from eventloom.operators import logs as ops
from eventloom.session import fresh_path
from eventloom.sources.feeds import read_table
from eventloom.sources.sinks import write_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "task_log")


def log_marker_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window function's per-row lines."""
    return ops.log_marker_filter(_log(spark, base_dir), WINDOW_ROW_MARKER + ":").select(
        "log_seq", "log_ts", "level", "task", "message"
    )


def log_field_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output-pattern fields of every line, as text."""
    return ops.log_field_extract(_log(spark, base_dir))


def ordered_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1000 lines in time order."""
    return ops.ordered_limit(_log(spark, base_dir), ["log_ts", "log_seq"], 1000, ["log_ts", "log_seq", "level", "message"])


def log_input_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_input_trace(_log(spark, base_dir))


def log_output_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_output_trace(_log(spark, base_dir))


def log_window_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_window_trace(_log(spark, base_dir))


def log_window_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_window_sizes(_log(spark, base_dir))


def log_input_output_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_input_output_diff(_log(spark, base_dir))


def log_output_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.log_output_duplicates(_log(spark, base_dir))


def log_merge_replay_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged input merged again and compared with the logged output, row by row."""
    return ops.log_merge_replay_check(_log(spark, base_dir))


def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row-tap line as a typed row (lazy)."""
    return ops.log_parse_all(_log(spark, base_dir))


def parse_log_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write every parsed row-tap line to a table."""
    write_table(parsed_log(spark, base_dir), out_path)


def log_parse_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed row-tap lines written to a table and read back."""
    path = fresh_path(spark, "parsed-log")
    parse_log_job(spark, base_dir, path)
    return spark.read.parquet(path)


def log_latency_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long readings take through the merge job by its own log, per feed and hour."""
    return ops.log_latency_by_hour(_log(spark, base_dir))
