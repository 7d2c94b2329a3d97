"""Stamping, uniting and validating feeds; event-time assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import millis_to_timestamp, window_start
from eventloom.schemas import UNION_COLUMNS


def source_conform(df: DataFrame, source: str, source_type: int, extras: dict | None = None,
                   offset_ms: int = 0, time: str = "eventTime") -> DataFrame:
    """Stamp a feed with its source name, type code and constant attributes, and shift its clock.

    ``source``, ``sourceType`` and every ``extras`` column are set on every row,
    replacing what the input held; ``time`` moves by ``offset_ms`` (null stays null).
    """
    cols = {"source": F.lit(source), "sourceType": F.lit(source_type).cast("int")}
    for name, value in (extras or {}).items():
        cols[name] = F.lit(value).cast("int") if isinstance(value, int) else F.lit(value)
    if offset_ms:
        cols[time] = F.col(time) + F.lit(offset_ms).cast("bigint")
    return df.withColumns(cols)


def union_streams(*dfs: DataFrame, columns: list[str] | None = UNION_COLUMNS) -> DataFrame:
    """UNION ALL of feeds whose columns differ, matched by name.

    A column a feed lacks is null in its rows; repeats are kept. With
    ``columns`` the result has exactly those columns in that order (missing
    ones as nulls); works for batch and streaming inputs alike.
    """
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    if columns is None:
        return united
    present = set(united.columns)
    return united.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def valid_rows(df: DataFrame, keys=("vin",), time: str = "eventTime") -> DataFrame:
    """Rows whose key columns and event time are all present."""
    cond = F.col(time).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def feed_validate(df: DataFrame, key: str = "vin", time: str = "eventTime") -> DataFrame:
    """Rows that cannot be merged, for quarantine: ``source, seq, reason``.

    ``null_vin`` when the key is null, else ``null_eventTime``. Valid rows
    (an empty or padded key is still a key) give nothing.
    """
    bad = df.where(F.col(key).isNull() | F.col(time).isNull())
    reason = F.when(F.col(key).isNull(), F.lit(f"null_{key}")).otherwise(F.lit(f"null_{time}"))
    return bad.select("source", "seq", reason.alias("reason"))


def keyed_tumbling_window(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime",
                          carry=("seq",)) -> DataFrame:
    """Assign each valid row to its key and epoch-aligned ``[windowStart, windowEnd)`` window."""
    ws = window_start(time, size_ms)
    return valid_rows(df, keys, time).select(
        *carry, *keys, time, ws.alias("windowStart"), (ws + size_ms).alias("windowEnd")
    )


def event_time_assign(df: DataFrame, time_text: Column, on_invalid: str = "error",
                      out: str = "eventTime", ts_out: str = "event_ts") -> DataFrame:
    """Take event time from a field's text form: whole numbers only.

    ``time_text`` is an expression giving the candidate as a long (or null
    when invalid). ``on_invalid="error"`` fails the job on the first invalid
    time, as the merge job would; ``"drop"`` leaves such rows out.
    """
    if on_invalid not in ("error", "drop"):
        raise ValueError("on_invalid must be 'error' or 'drop'")
    df = df.withColumn(out, time_text)
    if on_invalid == "drop":
        df = df.where(F.col(out).isNotNull())
    else:
        df = df.withColumn(
            out, F.when(F.col(out).isNull(), F.raise_error(F.lit("invalid event time"))).otherwise(F.col(out))
        )
    return df.withColumn(ts_out, millis_to_timestamp(out))


def timestamp_normalize(df: DataFrame, column: str, fallback: Column | None = None, fraction: str = "micros",
                        out: str = "device_ts", flag: str = "parse_failed") -> DataFrame:
    """Device clock text to a timestamp, with a fallback time and a failure flag.

    ``fraction="micros"`` (the default) parses strictly: the fraction is a
    decimal fraction of a second and dates must exist. ``"lenient_millis"``
    reproduces the legacy lenient parser: fraction digits count milliseconds
    and impossible dates roll over. Unparseable text gets ``fallback`` (the
    current time when none is given) and ``flag`` true.
    """
    from eventloom.functions.time import lenient_clock_timestamp, strict_clock_timestamp

    if fraction == "micros":
        ts = strict_clock_timestamp(F.col(column))
    elif fraction == "lenient_millis":
        ts = lenient_clock_timestamp(F.col(column))
    else:
        raise ValueError("fraction must be 'micros' or 'lenient_millis'")
    fb = fallback if fallback is not None else F.current_timestamp()
    return df.withColumn("_ts", ts).withColumn(out, F.coalesce(F.col("_ts"), fb)).withColumn(
        flag, F.col("_ts").isNull()
    ).drop("_ts")
