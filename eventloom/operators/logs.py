"""Queries over the merge job's log: filter, parse, sort, limit.

Each query is a filter on the message text (pushed right above the scan), a
projection of fields parsed with built-in regex functions, and, for the
console traces, a sort-then-limit that Spark runs as a top-k per partition
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.logfields import (
    INPUT_FIELDS_PATTERN, OUTPUT_FIELDS_PATTERN, decimal_or_null, extract_fields, integer_or_null,
)
from eventloom.functions.render import INPUT_MARKER, OUTPUT_MARKER, WINDOW_ROW_MARKER, WINDOW_SIZE_MARKER
from eventloom.functions.time import window_start
from eventloom.operators.windows import last_arrivals, merge_ordered


def log_marker_filter(logs: DataFrame, text: str, regex: bool = False) -> DataFrame:
    """Lines whose message contains ``text`` (or matches it as an unanchored regex)."""
    cond = F.col("message").rlike(text) if regex else F.col("message").contains(text)
    return logs.where(cond)


def ordered_limit(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order``, with ``columns``.

    ``order`` should end in a column that makes it total.
    """
    return df.orderBy(*order).limit(n).select(*columns)


def log_field_extract(logs: DataFrame, pattern: str = OUTPUT_FIELDS_PATTERN, keep=("log_seq", "log_ts")) -> DataFrame:
    """The named groups of the regex ``pattern`` as text columns, for every line with a message."""
    rows = logs.where(F.col("message").isNotNull())
    fields = extract_fields(F.col("message"), pattern)
    return rows.select(*keep, *[c.alias(n) for n, c in fields.items()])


_INT_FIELDS = {"sourceType": "int", "cnt": "int", "eventTime": "bigint", "windowStart": "bigint"}


def _typed(fields: dict[str, Column]) -> dict[str, Column]:
    return {n: integer_or_null(c, _INT_FIELDS[n]) if n in _INT_FIELDS else c for n, c in fields.items()}


def log_input_trace(logs: DataFrame, n: int = 2000) -> DataFrame:
    """Input-tap lines by log time: ``log_ts, eventTime, vin, source, sourceType``."""
    f = _typed(extract_fields(F.col("message"), INPUT_FIELDS_PATTERN))
    rows = log_marker_filter(logs, INPUT_MARKER).select("log_ts", "log_seq", *[c.alias(k) for k, c in f.items()])
    return ordered_limit(rows, ["log_ts", "log_seq"], n, ["log_ts", "eventTime", "vin", "source", "sourceType"])


_OUT_COLUMNS = ["windowStart", "log_ts", "eventTime", "cnt", "vin", "source", "sourceType"]


def _output_rows(logs: DataFrame, marker: str) -> DataFrame:
    f = _typed(extract_fields(F.col("message"), OUTPUT_FIELDS_PATTERN))
    return log_marker_filter(logs, marker).select("log_ts", "log_seq", *[c.alias(k) for k, c in f.items()])


def log_output_trace(logs: DataFrame, n: int = 1000) -> DataFrame:
    """Output-tap lines by event time (nulls last), then log sequence."""
    rows = _output_rows(logs, OUTPUT_MARKER)
    return ordered_limit(rows, [F.col("eventTime").asc_nulls_last(), "log_seq"], n, _OUT_COLUMNS)


def log_window_trace(logs: DataFrame, n: int = 2000) -> DataFrame:
    """The window function's per-row lines by log time. The colon keeps the size lines out."""
    rows = _output_rows(logs, WINDOW_ROW_MARKER + ":")
    return ordered_limit(rows, ["log_ts", "log_seq"], n, _OUT_COLUMNS)


def log_window_sizes(logs: DataFrame, n: int = 2000) -> DataFrame:
    """Window-size lines by log time, unparsed."""
    rows = log_marker_filter(logs, WINDOW_SIZE_MARKER)
    return ordered_limit(rows, ["log_ts", "log_seq"], n, ["log_ts", "message"])


def log_input_output_diff(logs: DataFrame) -> DataFrame:
    """Input lines whose ``(vin, eventTime)`` appears on no output line.

    These are rows dropped as late, or rows whose output line never shows.
    Shipper copies share ``log_seq`` and are exact, so a hash ``distinct``
    over the few parsed columns removes them after the filter.
    """
    fin = extract_fields(F.col("message"), "eventTime=(?<eventTime>.*?), vin=(?<vin>.*?), ")
    inputs = logs.where(F.col("message").contains(INPUT_MARKER)).select(
        "log_seq", "log_ts", fin["vin"].alias("vin"), integer_or_null(fin["eventTime"]).alias("eventTime")
    ).where(F.col("eventTime").isNotNull()).distinct()
    fout = extract_fields(F.col("message"), "eventTime=(?<eventTime>.*?), cnt=(?<cnt>.*?), vin=(?<vin>.*?), ")
    outputs = logs.where(F.col("message").contains(OUTPUT_MARKER)).select(
        fout["vin"].alias("vin"), integer_or_null(fout["eventTime"]).alias("eventTime")
    ).where(F.col("eventTime").isNotNull()).distinct()
    return inputs.join(outputs, on=["vin", "eventTime"], how="left_anti").select("log_seq", "log_ts", "vin", "eventTime")


def log_output_duplicates(logs: DataFrame) -> DataFrame:
    """Window positions ``(vin, windowStart, cnt)`` emitted on more than one log line."""
    f = extract_fields(F.col("message"), "windowStart=(?<windowStart>.*?), eventTime=(?<eventTime>.*?), cnt=(?<cnt>.*?), vin=(?<vin>.*?), ")
    rows = logs.where(F.col("message").contains(OUTPUT_MARKER)).select(
        "log_seq", f["vin"].alias("vin"), integer_or_null(f["windowStart"]).alias("windowStart"),
        integer_or_null(f["cnt"], "int").alias("cnt"),
    ).where(F.col("windowStart").isNotNull() & F.col("cnt").isNotNull() & F.col("vin").isNotNull())
    return (
        rows.groupBy("vin", "windowStart", "cnt")
        .agg(F.count_distinct("log_seq").alias("lines"))
        .where(F.col("lines") > 1)
    )


def log_merge_replay_check(logs: DataFrame, size_ms: int = 100) -> DataFrame:
    """Merge the logged input rows again and compare them with the logged output rows.

    ``status`` is ``missing`` without an output line, ``unexpected`` without an
    input line, ``differs`` or ``ok``. The latest line of a key and time counts.
    """
    lines = log_parse_all(logs).where("vin is not null and eventTime is not null")
    latest = ["log_ts", "log_seq"]
    expected = merge_ordered(lines.where(F.col("marker") == INPUT_MARKER).drop("windowStart", "cnt"), size_ms, seq=latest)
    logged = last_arrivals(lines.where(F.col("marker") == OUTPUT_MARKER), ["vin"], "eventTime", latest)
    told = ["windowStart", "cnt", "distance", "sourceType", "source", "speed", "attr21", "attr31", "attr32"]
    both = expected.select("vin", "eventTime", F.struct(*told).alias("expected")).join(
        logged.select("vin", "eventTime", F.struct(*told).alias("logged")), ["vin", "eventTime"], "full")
    status = (
        F.when(F.col("logged").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
        .when(~F.col("expected").eqNullSafe(F.col("logged")), "differs").otherwise("ok")
    )
    return both.select("vin", "eventTime", F.col("expected.cnt").alias("expected_cnt"), F.col("logged.cnt").alias("logged_cnt"),
                       status.alias("status"))


TAP_MARKERS = (INPUT_MARKER, WINDOW_ROW_MARKER, OUTPUT_MARKER)
_PARSED_TYPES = {
    "distance": "double", "sourceType": "int", "windowStart": "bigint", "eventTime": "bigint", "cnt": "int",
    "vin": "string", "source": "string", "speed": "int", "attr21": "int", "attr31": "int", "attr32": "int",
}
# A pair begins at the start or after ", " and ends before ", " or "}", so a truncated last pair never matches.
# Values may hold line breaks, and pieces without "=" hide no pair after them.
_PAIR_REGEX = r"(?s)(?:^|, )([^=,{}]+)=(.*?)(?=, |\})"


def log_parse_all(logs: DataFrame) -> DataFrame:
    """Every row-tap line as a typed row, whatever the order of its fields.

    Copies of a line (same ``log_seq``) count once.
    """
    is_tap = F.lit(False)
    for m in TAP_MARKERS:
        is_tap = is_tap | F.col("message").startswith(f"{m}: +I{{")
    # Shipper copies are exact: a hash distinct drops them.
    taps = logs.where(is_tap).select("log_seq", "log_ts", "level", "message").distinct()
    body = F.expr("substr(message, instr(message, '{') + 1)")
    names = F.regexp_extract_all(body, F.lit(_PAIR_REGEX), 1)
    values = F.regexp_extract_all(body, F.lit(_PAIR_REGEX), 2)
    parsed = taps.select(
        "log_seq", "log_ts", "level",
        F.substring_index("message", ": ", 1).alias("marker"),
        F.arrays_zip(names.alias("n"), values.alias("v")).alias("_pairs"),
    )

    def field(name: str, kind: str) -> Column:
        hit = F.filter("_pairs", lambda p: p["n"] == name)
        text = F.when(F.size(hit) > 0, hit[0]["v"])
        if kind == "string":
            return text
        if kind == "double":
            return decimal_or_null(text)
        return integer_or_null(text, kind)

    return parsed.select("log_seq", "log_ts", "level", "marker",
                         *[field(n, k).alias(n) for n, k in _PARSED_TYPES.items()])


def log_latency_by_hour(logs: DataFrame) -> DataFrame:
    """``source, hourStart, readings, emitted, p50_ms, p99_ms, max_ms``: from a reading's first input to its first output line.

    Readings are known by vehicle, time and feed, and belong to the hour in
    which they went in. Log times are in milliseconds, so the exact quantiles
    keep a count of each distinct wait, of which there are few.
    """
    lines = log_parse_all(logs).where("vin is not null and eventTime is not null and source is not null")
    at = F.unix_micros("log_ts")
    readings = lines.groupBy("vin", "eventTime", "source").agg(
        F.min(F.when(F.col("marker") == INPUT_MARKER, at)).alias("into"), F.min(F.when(F.col("marker") == OUTPUT_MARKER, at)).alias("out"))
    readings = readings.where("into is not null").withColumn("wait", (F.col("out") - F.col("into")) / F.lit(1000.0))
    hour = F.timestamp_micros(window_start("into", 3_600_000_000))
    return readings.groupBy("source", hour.alias("hourStart")).agg(
        F.count("*").alias("readings"), F.count("out").alias("emitted"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY wait)").alias(n) for q, n in ((0.5, "p50_ms"), (0.99, "p99_ms"))],
        F.max("wait").alias("max_ms"))
