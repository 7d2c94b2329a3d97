"""Jobs over stored raw JSON records (``feed_json``), each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.jsonfields import declared_field, is_object, parse_declared
from eventloom.operators import records as ops
from eventloom.operators.conform import event_time_assign as _event_time_assign
from eventloom.plans import backfill
from eventloom.session import fresh_path
from eventloom.sources.feeds import read_table
from eventloom.sources.sinks import write_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_json")


def event_time_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with a whole-number event time (others dropped), as epoch ms and timestamp."""
    recs = _records(spark, base_dir).where(is_object(F.col("value")))
    time = declared_field(parse_declared(F.col("value"), [("eventTime", "integer_text")]), "eventTime",
                          "integer_text")
    return _event_time_assign(recs, time, on_invalid="drop").select("record_id", "eventTime", "event_ts")


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot become telemetry rows, with the reason (lazy)."""
    return ops.quarantine_reasons(_records(spark, base_dir)).select(
        "record_id", "shard", "arrival_ts", "value", "reason"
    )


def json_corrupt_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records appended to a quarantine table, read back."""
    path = fresh_path(spark, "json-quarantine")
    quarantine_records_job(spark, base_dir, path)
    return spark.read.parquet(path)


def json_schemaless_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete JSON objects with key and time pulled out and the rest as a variant payload."""
    return ops.schemaless_ingest(_records(spark, base_dir))


def json_sent_time_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """``sentAt`` of each JSON object parsed strictly, arrival time as fallback."""
    return ops.sent_time_normalize(_records(spark, base_dir))


def json_records_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records as typed telemetry rows with the declared schema."""
    return ops.parse_records(_records(spark, base_dir))


def merge_ordered_json_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored JSON records reprocessed into the timeline table; rejects go to quarantine."""
    out = fresh_path(spark, "json-timeline")
    quarantine = fresh_path(spark, "json-quarantine")
    return backfill.json_backfill(spark, base_dir, out, quarantine)


def quarantine_records_job(spark: SparkSession, base_dir: str, quarantine_path: str) -> None:
    """Append the records that cannot become telemetry rows to the quarantine table."""
    write_table(rejected_records(spark, base_dir), quarantine_path, mode="append")
