"""Watermark and lateness analysis over stored feeds.

Rows are taken in delivery order (``seq``). The watermark at a row is the
greatest event time among valid rows delivered before it, minus the delay,
over all keys and feeds together -- the watermark a streaming merge sets once
after the union. A row is late when its window has closed under that
watermark: ``windowStart + size <= watermark``. A row behind the watermark
whose window is still open is not late.

The delivery-order running max is a chunked scan (``eventloom.operators.scan``),
never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import window_start
from eventloom.operators.conform import valid_rows
from eventloom.operators.scan import DEFAULT_ROWS_PER_CHUNK, running_aggregate

MERGE_DELAY_MS = 60_100
WINDOW_MS = 100


def max_time_before(df: DataFrame, time: str = "eventTime", seq: str = "seq", keys=(),
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, out: str = "max_before") -> DataFrame:
    """Valid rows (exact copies once) with the greatest event time delivered before each.

    ``keys`` restricts the running max to rows of the same key (for example
    ``("vin", "source")``); by default it runs over everything.
    """
    return running_aggregate(df, keys=list(keys), order=[seq], value=time, op="max", out=out,
                             exclusive=True, dedup_on=seq, rows_per_chunk=rows_per_chunk)


def delivery_watermark(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, size_ms: int = WINDOW_MS,
                       keys=("vin",), time: str = "eventTime", seq: str = "seq",
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Valid rows with ``watermark``, ``windowStart`` and ``late`` at their delivery."""
    cols = [seq, *keys, time, *[c for c in ("source", "arrival_ts") if c in df.columns]]
    rows = max_time_before(valid_rows(df, keys, time).select(*cols), time, seq, rows_per_chunk=rows_per_chunk)
    wm = F.col("max_before") - F.lit(delay_ms)
    ws = window_start(time, size_ms)
    return (
        rows.withColumn("watermark", wm)
        .withColumn("windowStart", ws)
        .withColumn("late", F.coalesce(F.col("windowStart") + size_ms <= F.col("watermark"), F.lit(False)))
        .drop("max_before")
    )


def watermark_bounded(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, **kw) -> DataFrame:
    """``seq, watermark`` for every valid row."""
    return delivery_watermark(df, delay_ms, **kw).select("seq", "watermark")


def late_row_report(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, size_ms: int = WINDOW_MS, **kw) -> DataFrame:
    """Rows a streaming merge would drop as late, with how late they are."""
    rows = delivery_watermark(df, delay_ms, size_ms, **kw).where("late")
    return rows.select(
        "seq", "vin", "eventTime", "source", "windowStart", "watermark",
        (F.col("watermark") - (F.col("windowStart") + size_ms)).alias("lateness_ms"),
    )


def late_rows_by_bucket(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, size_ms: int = WINDOW_MS,
                        bucket_ms: int = 3_600_000, by: str = "source", bucket_name: str = "hourStart",
                        **kw) -> DataFrame:
    """Per feed and event-time bucket (an hour by default): valid rows and late rows."""
    rows = delivery_watermark(df, delay_ms, size_ms, **kw)
    return rows.groupBy(by, window_start("eventTime", bucket_ms).alias(bucket_name)).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("late"), 1)).alias("late_rows")
    )


def late_rows_by_vehicle(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, size_ms: int = WINDOW_MS,
                         bucket_ms: int = 86_400_000, **kw) -> DataFrame:
    """Per vehicle and UTC day: valid rows, late rows and the greatest lateness."""
    rows = delivery_watermark(df, delay_ms, size_ms, **kw)
    lateness = F.when(F.col("late"), F.col("watermark") - (F.col("windowStart") + size_ms))
    return rows.groupBy("vin", window_start("eventTime", bucket_ms).alias("dayStart")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(lateness).alias("late_rows"), F.max(lateness).alias("max_lateness_ms")
    )


def watermark_delay_sweep(df: DataFrame, delays_ms=(0, 1000, 10_000, 60_100, 300_000, 3_600_000),
                          size_ms: int = WINDOW_MS, by: str = "source", time: str = "eventTime",
                          seq: str = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per candidate delay and feed: valid rows and how many would be late.

    One scan computes the running max; every delay is one conditional count
    in the same aggregation, unpivoted at the end.
    """
    rows = max_time_before(valid_rows(df, ("vin",), time).select(seq, time, by), time, seq,
                           rows_per_chunk=rows_per_chunk)
    wend = window_start(time, size_ms) + size_ms
    aggs = [F.count(F.lit(1)).alias("rows")]
    for d in delays_ms:
        aggs.append(F.count(F.when(wend <= F.col("max_before") - F.lit(d), 1)).alias(f"late_{d}"))
    counts = rows.groupBy(by).agg(*aggs)
    stack = ", ".join(f"{d}L, late_{d}" for d in delays_ms)
    return counts.selectExpr(by, "rows", f"stack({len(delays_ms)}, {stack}) as (delay_ms, late_rows)").select(
        "delay_ms", by, "rows", "late_rows"
    )


def window_close_latency(df: DataFrame, delay_ms: int = MERGE_DELAY_MS, size_ms: int = WINDOW_MS,
                         keys=("vin",), time: str = "eventTime", seq: str = "seq",
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each key window, the arrival at which the watermark first closes it.

    The watermark reaches ``T = windowStart + size + delay`` at the first
    delivered row whose own event time is at least ``T``. So for every
    threshold the answer is the earliest delivery among rows at or after it
    in event time: a running min of ``(seq, arrival_ts)`` taken backwards over
    event-time buckets. That table is bounded by the time span, not by the
    row count, and is joined to the windows on the threshold.
    """
    keys = list(keys)
    valid = valid_rows(df, keys, time)
    # Bucket times so that every threshold starts a bucket.
    off = (size_ms + delay_ms) % size_ms
    shifted = F.col(time) - F.lit(off)
    bucket = F.col(time) - F.pmod(shifted, F.lit(size_ms))
    firsts = valid.groupBy(bucket.alias("bucket")).agg(
        F.min(seq).alias("_s"), F.min_by("arrival_ts", seq).alias("_a")
    ).select("bucket", F.struct(F.col("_s").alias("s"), F.col("_a").alias("a")).alias("first"))

    windows = valid.select(*keys, window_start(time, size_ms).alias("windowStart")).distinct()
    windows = windows.withColumn("threshold", F.col("windowStart") + F.lit(size_ms + delay_ms))
    thresholds = windows.select(F.col("threshold").alias("bucket")).distinct().withColumn(
        "first", F.lit(None).cast("struct<s:bigint,a:timestamp>")
    )
    table = firsts.unionByName(thresholds).groupBy("bucket").agg(F.min("first").alias("first"))
    # Buckets lie between the earliest row's bucket and the latest threshold;
    # that span bounds the table's size, so the chunks are sized without
    # building the table twice.
    span = valid.agg(F.min(time).alias("lo"), F.max(time).alias("hi")).first()
    if span["lo"] is None:
        stats = (1, 0, 0)
    else:
        first_bucket = span["lo"] - (span["lo"] - off) % size_ms
        last_bucket = span["hi"] - span["hi"] % size_ms + size_ms + delay_ms
        stats = ((last_bucket - first_bucket) // size_ms + 1, -last_bucket, -first_bucket)
    # Running min from the latest bucket backwards: order by the negated bucket.
    suffix = running_aggregate(table.withColumn("_neg", -F.col("bucket")), keys=[], order=["_neg"],
                               value="first", op="min", out="close", rows_per_chunk=rows_per_chunk, stats=stats)
    closes = suffix.select(F.col("bucket").alias("threshold"), F.col("close.a").alias("close_arrival"))
    out = windows.join(closes, on="threshold", how="left")
    wait = F.unix_micros("close_arrival") / F.lit(1000.0) - (F.col("windowStart") + size_ms)
    return out.select(*keys, "windowStart", "close_arrival", wait.cast("double").alias("wait_ms"))


def out_of_order_rows(df: DataFrame, keys=("vin", "source"), time: str = "eventTime", seq: str = "seq",
                      by: str = "source", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per feed: valid rows, and rows delivered after a later event of the same vehicle and feed."""
    cols = list(dict.fromkeys([seq, *keys, time, by]))
    rows = max_time_before(valid_rows(df, ("vin",), time).select(*cols), time, seq, keys=keys,
                           rows_per_chunk=rows_per_chunk)
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("max_before") > F.col(time), 1)).alias("out_of_order"),
    )


def arrival_lag_quantiles(df: DataFrame, time: str = "eventTime", seq: str = "seq", by: str = "source",
                          quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Per feed: exact row count and max lag, and approximate lag quantiles.

    ``lag_ms`` is arrival minus event time in milliseconds with fractions.
    ``percentile_approx`` with ``accuracy`` 10,000 keeps each estimate within
    rank 0.0001 x rows of the exact quantile, shuffling only sketches.
    """
    lag = F.unix_micros("arrival_ts") / F.lit(1000.0) - F.col(time)
    rows = valid_rows(df, ("vin",), time).select(seq, by, lag.alias("lag_ms")).distinct()
    names = ["p" + format(q, "g").split(".")[1].ljust(2, "0") for q in quantiles]
    pct = F.percentile_approx("lag_ms", list(quantiles), accuracy)
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), pct.alias("_q"), F.max("lag_ms").alias("max_lag"))
    return agg.select(by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_lag")
