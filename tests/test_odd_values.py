"""Values that must not stop a job: records that are nearly JSON, times no clock has, very large numbers.

All texts here are made up for these tests.
"""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from eventloom.functions.logfields import extract_fields
from eventloom.functions.render import plain_double
from eventloom.functions.time import lenient_clock_timestamp
from eventloom.operators.logs import log_parse_all
from eventloom.operators.records import parse_records, quarantine_reasons, schemaless_ingest, telemetry_from_records
from eventloom.plans.records import event_time_assign
from eventloom.operators.windows import merge_ordered, window_sort

GOOD = '{"vin": "A", "eventTime": 1715040000000}'
BAD = [GOOD + " junk", GOOD + GOOD, GOOD.replace('"', "'"), '{"vin": "A", "vin": "B", "eventTime": 1}', "[" + GOOD + "]", GOOD[:-1], "", "7"]


def _records(spark, values):
    rows = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "record_id long, shard int, value string")
    return rows.withColumn("arrival_ts", F.timestamp_seconds(F.lit(0)))


def test_only_one_whole_object_is_a_record(spark):
    records = _records(spark, [GOOD, *BAD])
    assert [r.record_id for r in telemetry_from_records(records).collect()] == [0]
    assert [r.record_id for r in schemaless_ingest(records).collect()] == [0]
    assert {r.record_id: r.reason for r in quarantine_reasons(records).collect()} == {i + 1: "not_object" for i in range(len(BAD))}
    assert parse_records(records).where("corrupt_record is not null").count() == len(BAD)


def test_any_integer_that_fits_a_bigint_is_a_time(spark):
    records = _records(spark, [GOOD, GOOD.replace("1715040000000", "99999999999999999"), GOOD.replace("1715040000000", '" 9223372036854775807 "'), GOOD.replace("1715040000000", "9223372036854775808")])
    assert [r.eventTime for r in telemetry_from_records(records).orderBy("record_id").collect()] == [1715040000000, 99999999999999999, 2**63 - 1]
    assert [(r.record_id, r.reason) for r in quarantine_reasons(records).collect()] == [(3, "invalid_time")]


def test_event_time_comes_from_whole_objects_only(spark, scratch):
    _records(spark, [GOOD, *BAD]).write.parquet(f"{scratch}/feed_json.parquet")
    assert [(r.record_id, r.eventTime) for r in event_time_assign(spark, scratch).collect()] == [(0, 1715040000000)]


def test_log_values_with_line_breaks_and_commas_hide_no_field(spark):
    texts = ["windowed_value: +I{vin=A\nB, eventTime=5, source=CAN}", "windowed_value: +I{vin=A, b, eventTime=6, source=x=y}", "watermarkedStream: +I{vin=C, eventTi"]
    logs = spark.createDataFrame([(i, "INFO", t) for i, t in enumerate(texts)], "log_seq long, level string, message string").withColumn("log_ts", F.timestamp_seconds(F.lit(0)))
    found = log_parse_all(logs).orderBy("log_seq").select("vin", "eventTime", "source").collect()
    assert [tuple(r) for r in found] == [("A\nB", 5, "CAN"), ("A", 6, "x=y"), ("C", None, None)]


def test_lenient_clock_text_with_huge_numbers_is_null(spark):
    texts = ["2024-05-06T00:00:00.123456789012345678", "20240000000-05-06T00:00:00.1", "2024-99999999999-06T00:00:00.1", "2024-05-06T00:00:00.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_clock_timestamp(F.col("t")).isNull()).collect()
    assert [r[0] for r in rows] == [True, True, True, False]


def test_doubles_never_have_an_exponent(spark):
    values = [1.5e20, -2.5e-21, 1e18, 1.2345678901234567e300, 5e-324, 0.1]
    rows = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_double(F.col("v"))).collect()]
    assert [float(r) for r in rows] == values and not any("E" in r for r in rows)
    assert rows[:2] == ["150000000000000000000.0", "-0.0000000000000000000025"]


def test_a_stuck_clock_gives_one_row(spark):
    rows = spark.range(100_000).select(F.lit("A").alias("vin"), F.lit(50).cast("long").alias("eventTime"), F.col("id").alias("seq"))
    assert [tuple(r) for r in merge_ordered(rows).collect()] == [("A", 50, 99_999, 0, 1)]
    assert [tuple(r) for r in window_sort(rows).collect()] == [("A", 0, [50], [99_999])]


def test_doubles_of_two_decimals_read_back(spark):
    values = [0.01, 0.07, 0.1, 1.1, -1.25, 4.35, 100.0, 1e7, 38470986.9, 169946138.22, -99999999999.99, 9999999999999.99, 1e13, 0.015, 1.005, 0.0, None]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_double(F.col("v")).alias("t")).collect()]
    assert got == [None if v is None else f"{Decimal(repr(v)):f}" + (".0" if "." not in f"{Decimal(repr(v)):f}" else "") for v in values]


def test_fields_are_found_in_one_match_of_the_pattern(spark):
    # Log lines made up for the test; some hold the character that separates the groups, or a second match.
    lines = ["x a=1, b=2, c", "a=1\x01, b=2\x01, ", "a=, b=, a=3, b=4, ", "a=1, b=2", "a=$1\\, b=\n, ", "", None]
    found = extract_fields(F.col("m"), "a=(?<a>.*?), (b)=(?<b>.*?), ")
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(lines)], "i int, m string").select("i", found["a"].alias("a"), found["b"].alias("b"))
    assert [(r.a, r.b) for r in rows.orderBy("i").collect()] == [
        ("1", "2"), ("1\x01", "2\x01"), ("", ""), (None, None), ("$1\\", "\n"), (None, None), (None, None)]
    # Lines without that character are searched once for all fields.
    assert "regexp_replace" in rows._jdf.queryExecution().optimizedPlan().toString()
