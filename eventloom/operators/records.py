"""Raw JSON telemetry records: typed rows, quarantine, semi-structured ingest.

Typed jobs parse records with a declared schema; the schemaless
ingest keeps the whole object as a ``variant``. Fields are read with strict
JSON typing (``eventloom.functions.jsonfields``). Works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.jsonfields import declared_field, is_object, parse_declared, parse_record, typed_field
from eventloom.functions.time import strict_clock_timestamp
from eventloom.operators.conform import valid_rows
from eventloom.operators.windows import last_arrivals
from eventloom.schemas import TELEMETRY_JSON_FIELDS

_SQL_TYPES = {"string": "string", "int": "int", "bigint": "bigint", "double": "double", "integer_text": "bigint"}


def parse_records(records: DataFrame, fields=TELEMETRY_JSON_FIELDS, value: str = "value",
                  keep=("record_id", "shard", "arrival_ts"), corrupt: str = "corrupt_record") -> DataFrame:
    """Typed columns from each record's JSON object, with a corrupt-record column.

    ``fields`` declares ``(name, kind)`` pairs; a dotted name reads a nested
    field and becomes a column named after its last part. ``corrupt`` holds
    the text when it is not one complete JSON object (truncated, empty, an
    array), with every field null; a null value gives nulls throughout.
    """
    rows = records.withColumn("_obj", is_object(F.col(value))).withColumn("_j", parse_declared(F.col(value), fields))
    obj = F.col("_obj")
    cols = []
    for name, kind in fields:
        out = name.split(".")[-1]
        cols.append(F.when(obj, declared_field(F.col("_j"), name, kind)).cast(_SQL_TYPES[kind]).alias(out))
    bad = F.when(F.col(value).isNotNull() & ~obj, F.col(value)).alias(corrupt)
    return rows.select(*keep, *cols, bad)


def quarantine_reasons(records: DataFrame, value: str = "value", key: str = "vin", time: str = "eventTime") -> DataFrame:
    """Records that cannot become telemetry rows, with the first reason that applies.

    ``null_value``, ``not_object``, ``missing_vin`` (absent, null or not a
    string), ``invalid_time`` (absent, null, or not an integer bare or quoted).
    """
    fields = [(key, "string"), (time, "integer_text")]
    rows = records.withColumn("_j", parse_declared(F.col(value), fields))
    vin = declared_field(F.col("_j"), key, "string")
    et = declared_field(F.col("_j"), time, "integer_text")
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~is_object(F.col(value)), F.lit("not_object"))
        .when(vin.isNull(), F.lit(f"missing_{key}"))
        .when(et.isNull(), F.lit("invalid_time"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_j")


def schemaless_ingest(records: DataFrame, value: str = "value", key: str = "vin", time: str = "eventTime",
                      keep=("record_id", "arrival_ts")) -> DataFrame:
    """Complete JSON objects as a semi-structured ``payload`` with key and time pulled out.

    No schema is declared: every field, nested and unknown ones included,
    stays in the variant with its JSON type.
    """
    rows = records.withColumn("_v", parse_record(F.col(value)))
    rows = rows.where(is_object(F.col(value)))
    return rows.select(
        *keep,
        typed_field(F.col("_v"), key, "string").alias(key),
        typed_field(F.col("_v"), time, "integer_text").alias(time),
        F.col("_v").alias("payload"),
    )


def sent_time_normalize(records: DataFrame, value: str = "value", field: str = "sentAt",
                        fallback: str = "arrival_ts") -> DataFrame:
    """``sentAt`` text of each complete object parsed strictly, with a fallback and a failure flag."""
    rows = records.where(is_object(F.col(value))).withColumn("_j", parse_declared(F.col(value), [(field, "string")]))
    text = declared_field(F.col("_j"), field, "string")
    ts = strict_clock_timestamp(text)
    return rows.select(
        "record_id", text.alias("sent_text"),
        F.coalesce(ts, F.col(fallback)).alias("sent_ts"),
        ts.isNull().alias("parse_failed"),
    )


def telemetry_from_records(records: DataFrame) -> DataFrame:
    """Valid telemetry rows from raw records: a string ``vin`` and an integer ``eventTime``."""
    fields = [f for f in TELEMETRY_JSON_FIELDS if f[0] in
              ("vin", "speed", "distance", "eventTime", "sourceType", "source", "attr21", "attr31", "attr32", "sentAt")]
    rows = parse_records(records, fields, keep=("record_id", "arrival_ts"))
    return rows.where(F.col("vin").isNotNull() & F.col("eventTime").isNotNull()).drop("corrupt_record")


def readings_on_both_sides(rows: DataFrame, records: DataFrame) -> DataFrame:
    """``vin, eventTime, source, seq, record_id, status``: typed feed rows against raw JSON records, reading by reading.

    ``status`` is ``feed_only``, ``json_only``, ``differs`` or ``same``. The last
    arrival of a reading stands for it on either side, taken whole.
    """
    key, told = ["vin", "source"], ["speed", "distance", "sourceType", "attr21", "attr31", "attr32"]
    fed = last_arrivals(valid_rows(rows, key), key, "eventTime", ["seq"]).select(*key, "eventTime", "seq", F.struct(*told).alias("fed"))
    sent = last_arrivals(telemetry_from_records(records).where("source is not null"), key, "eventTime", ["arrival_ts", "record_id"])
    both = fed.join(sent.select(*key, "eventTime", "record_id", F.struct(*told).alias("sent")), [*key, "eventTime"], "full")
    status = (F.when(F.col("record_id").isNull(), "feed_only").when(F.col("seq").isNull(), "json_only")
              .when(F.col("fed").eqNullSafe(F.col("sent")), "same").otherwise("differs"))
    return both.select("vin", "eventTime", "source", "seq", "record_id", status.alias("status"))
