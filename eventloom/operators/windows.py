"""Last-arrival dedup and the per-key tumbling-window operators.

The merge keeps, for each key and event millisecond, the row that arrived
last (greatest ``seq``), orders the survivors of each key window by time and
numbers them 1..n. The last arrival is an aggregate that combines map-side:
copies, and rows that a later one replaces, are gone before the shuffle, so a
unit whose clock is stuck on one millisecond sends one row from each map task
however many it reported. A window spans ``size_ms`` of event time, so a window
partition then holds at most ``size_ms`` rows however busy the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.time import window_start
from eventloom.operators.conform import valid_rows


def _cols(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def with_window_start(df: DataFrame, size_ms: int, time: str = "eventTime", name: str = "windowStart") -> DataFrame:
    return df.withColumn(name, window_start(time, size_ms))


def last_arrivals(df: DataFrame, keys: list[str], time: str, seq: list[str]) -> DataFrame:
    """The whole row with the greatest ``seq`` of each key and time; columns as in ``df``."""
    rest = [c for c in df.columns if c not in (*keys, time)]
    last = df.groupBy(*keys, time).agg(F.max_by(F.struct(*rest), F.struct(*seq)).alias("_last"))
    return last.select(*[F.col("_last").getField(c).alias(c) if c in rest else F.col(c) for c in df.columns])


def merge_ordered(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime",
                  seq="seq", validate: bool = True) -> DataFrame:
    """Ordered, deduplicated, numbered timeline per key and tumbling window.

    Output: every input column plus ``windowStart`` and ``cnt``, the 1-based
    position by time among the survivors of the same key window.
    """
    keys, seq = _cols(keys), _cols(seq)
    if validate:
        df = valid_rows(df, keys, time)
    return number_windows(with_window_start(last_arrivals(df, keys, time, seq), size_ms, time), keys, time)


def number_windows(kept: DataFrame, keys=("vin",), time: str = "eventTime") -> DataFrame:
    """Surviving rows with ``cnt``, their position by time in their key window."""
    pos = F.row_number().over(Window.partitionBy(*_cols(keys), "windowStart").orderBy(time))
    return kept.withColumn("cnt", pos.cast("int"))


def dedup_last_wins(df: DataFrame, keys=("vin",), time: str = "eventTime", seq="seq",
                    validate: bool = True) -> DataFrame:
    """One row per key and millisecond: the last arrival, taken whole.

    Fields of replaced rows are never merged in. Shuffles on ``(keys, time)``.
    """
    keys, seq = _cols(keys), _cols(seq)
    if validate:
        df = valid_rows(df, keys, time)
    return last_arrivals(df, keys, time, seq)


def dedup_losers(df: DataFrame, keys=("vin",), time: str = "eventTime", seq: str = "seq",
                 source: str = "source", validate: bool = True) -> DataFrame:
    """Rows replaced by a later arrival, each with the row that replaced it.

    Exact copies (same ``seq``) count once. Winners are an aggregate that
    combines map-side; the join with them splits a key and time that very many
    rows share.
    """
    keys = _cols(keys)
    if validate:
        df = valid_rows(df, keys, time)
    rows = df.select(*keys, time, seq, source)
    winners = rows.groupBy(*keys, time).agg(F.max(seq).alias("winner_seq"), F.max_by(source, seq).alias("winner_source"))
    return rows.distinct().join(winners, [*keys, time]).where(F.col(seq) != F.col("winner_seq"))


def window_sequence(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime",
                    seq="seq") -> DataFrame:
    """Position ``cnt`` of each surviving row in its key window."""
    merged = merge_ordered(df, size_ms, keys, time, seq)
    return merged.select(*_cols(seq)[:1], *_cols(keys), time, "windowStart", "cnt")


def _survivor_arrays(df: DataFrame, keys: list[str], time: str, seq: str, size_ms: int) -> DataFrame:
    """Per key window: survivors' ``(time, seq)`` pairs in time order, at most one a millisecond."""
    last = valid_rows(df, keys, time).groupBy(*keys, time).agg(F.max(seq).alias("_seq"))
    return with_window_start(last, size_ms, time).groupBy(*keys, "windowStart").agg(
        F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col("_seq").alias("s")))).alias("_kept")
    )


def window_sort(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime",
                seq: str = "seq") -> DataFrame:
    """Per key window, survivors' times ascending (``event_times``) and their ``seqs``, aligned."""
    keys = _cols(keys)
    arr = _survivor_arrays(df, keys, time, seq, size_ms)
    return arr.select(
        *keys, "windowStart",
        F.transform("_kept", lambda x: x["t"]).alias("event_times"),
        F.transform("_kept", lambda x: x["s"]).alias("seqs"),
    )


def window_distinct_count(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime") -> DataFrame:
    """Distinct event times per key window -- the window's size after dedup.

    A set per window with map-side combining; its size is bounded by the
    window length in milliseconds.
    """
    keys = _cols(keys)
    df = with_window_start(valid_rows(df, keys, time), size_ms, time)
    return df.groupBy(*keys, "windowStart").agg(F.size(F.collect_set(time)).cast("bigint").alias("n"))


def window_size_histogram(df: DataFrame, size_ms: int = 100, keys=("vin",), time: str = "eventTime") -> DataFrame:
    """How many key windows hold 1, 2, 3, ... distinct event times."""
    counts = window_distinct_count(df, size_ms, keys, time)
    return counts.groupBy(F.col("n").alias("size")).agg(F.count(F.lit(1)).alias("windows"))


def distinct_times_approx(df: DataFrame, bucket_ms: int = 3_600_000, keys=("vin",), time: str = "eventTime",
                          lg_k: int = 12, name: str = "hourStart") -> DataFrame:
    """Estimated distinct event times per key and ``bucket_ms`` bucket.

    An HLL sketch per group (lg_k=12: about 1.6% relative standard error)
    merged map-side, so only sketches are shuffled. Small groups stay in the
    sketch's exact list mode.
    """
    keys = _cols(keys)
    df = valid_rows(df, keys, time).withColumn(name, window_start(time, bucket_ms))
    return df.groupBy(*keys, name).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(time, lg_k)).cast("bigint").alias("distinct_times")
    )
