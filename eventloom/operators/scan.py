"""Running aggregates along an order, split so that no task holds a whole key.

A running max, min or sum per key (or over the whole table) is computed in
two levels:

1. Rows are cut into chunks along the order. A key with at most
   ``rows_per_chunk`` rows is one chunk; larger keys -- or the whole table when
   there are no keys -- are split at sampled quantiles of the order, so a hot
   key (say, a placeholder id carrying a third of all rows) spreads over many
   tasks, bursts and stuck clocks included.
2. Within each ``(key, chunk)`` a window function computes the local running
   value; each chunk's total goes to a small table where a window over the
   chunks of the key gives the offset from all earlier chunks; the offset is
   joined back and combined with the local value.

The table of hot keys has at most ``rows / rows_per_chunk`` rows by
construction; it is broadcast only when its counted size is within
``broadcast_rows`` and joined by shuffle otherwise. Cut points are taken from
a sample whose size is bounded by the number of ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

DEFAULT_ROWS_PER_CHUNK = 2_000_000
DEFAULT_BROADCAST_ROWS = 200_000
SAMPLES_PER_RANGE = 64  # a range then strays from the wanted row count by about an eighth

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def assign_chunks(df: DataFrame, keys: list[str], order_col: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  name: str = "_chunk", broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  min_chunks: int | None = None, stats: tuple[int, int, int] | None = None,
                  tie_col: str | None = None) -> tuple[DataFrame, bool]:
    """Add ``name``: a chunk id that never decreases along ``order_col``, then ``tie_col``, within a key.

    Rows equal in key and both columns always share a chunk. Without a (numeric)
    ``tie_col``, so do all rows of one order value. Returns the
    frame and whether any key was split (if not, every chunk id is 0). With no
    keys the table is always split, into at least ``min_chunks`` ranges
    (default: the cluster's parallelism), so the scan runs in parallel;
    ``stats`` may give ``(rows, lowest, highest)`` order values when the
    caller knows them (or bounds them) more cheaply than a pass over ``df``.
    """
    if not keys:
        if min_chunks is None:
            min_chunks = df.sparkSession.sparkContext.defaultParallelism
        if stats is not None:
            # Known span of an evenly filled order column: equal-width ranges.
            n, lo, hi = stats
            chunks = max(min_chunks, math.ceil(n / rows_per_chunk), 1)
            width = max(1, math.ceil((hi - lo + 1) / chunks))
            return df.withColumn(name, F.expr(f"(`{order_col}` - ({lo}L)) div ({width}L)")), True
        return quantile_chunks(df, order_col, min_chunks, name, rows_per_chunk, tie_col=tie_col), True

    # Keys above the chunk size. Their table has at most rows / rows_per_chunk
    # rows, so it is broadcast when its counted size is within the bound.
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows")).first()
    if not stats["keys"]:
        return df.withColumn(name, F.lit(0).cast("bigint")), False
    side = hot.select(*keys, F.lit(True).alias("_hot"))
    side = F.broadcast(side) if stats["keys"] <= broadcast_rows else side
    joined = df.join(side, on=keys, how="left")
    # One set of quantile cut points over all hot rows: any key's share of a
    # range is at most the range itself, so no (key, range) exceeds the size.
    chunks = math.ceil(stats["rows"] / rows_per_chunk)
    cut = quantile_chunks(joined, order_col, chunks, "_range", rows_per_chunk, where=F.col("_hot"), tie_col=tie_col)
    chunk = F.when(F.col("_hot"), F.col("_range")).otherwise(F.lit(0)).cast("bigint")
    return cut.withColumn(name, chunk).drop("_hot", "_range"), True


def quantile_chunks(df: DataFrame, order_col: str, min_chunks: int, name: str = "_chunk",
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, where: Column | None = None,
                    tie_col: str | None = None) -> DataFrame:
    """Cut the order ``(order_col, tie_col)`` into at least ``min_chunks`` ranges of about equal row counts.

    Cut points come from a sample of ``SAMPLES_PER_RANGE`` rows a range, drawn
    where the rows lie: 16 bytes a sampled row reach the driver, and no task
    sees more than its own rows. Each row finds its range by binary search in
    the JVM. A burst of rows in a narrow part of the order is thus cut as
    finely as the rest, and an order value that fills several ranges by itself
    (a clock that is stuck) is split along ``tie_col``. The range id never
    decreases along the order. ``where`` restricts the rows that are sampled.
    """
    rows = df if where is None else df.where(where)
    n = rows.count()
    chunks = max(1, min_chunks, math.ceil(n / rows_per_chunk))
    if chunks == 1 or not n:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    tie = F.col(tie_col) if tie_col else F.lit(0)
    points = rows.select(F.col(order_col).cast("double").alias("value"), tie.cast("double").alias("tie")).dropna(subset=["value"])
    share = 1.25 * SAMPLES_PER_RANGE * chunks / n
    points = (points if share >= 1 else points.sample(share, seed=17)).toPandas().sort_values(["value", "tie"], na_position="first")
    cuts = points.iloc[sorted({len(points) * i // chunks for i in range(1, chunks)})] if len(points) else points
    times = cuts["value"].value_counts()
    # Beyond 2^53 a double stands for several order values, which the tie column must not reorder.
    stuck = [v for v in times.index[times > 1].tolist() if abs(v) < 2**53] if tie_col else []
    # A stuck value is a range of its own, cut again along the tie column.
    splits = sorted({*cuts["value"], *(math.nextafter(v, math.inf) for v in stuck)})
    out = _with_range(df, order_col, splits, name)
    if not stuck:
        return out
    ties = sorted(set(cuts.loc[cuts["value"].isin(stuck), "tie"].dropna()))
    within = F.when(F.col(order_col).cast("double").isin(stuck), F.col("_within")).otherwise(F.lit(0))
    return _with_range(out, tie_col, ties, "_within").withColumn(name, F.col(name) * (len(ties) + 1) + within).drop("_within")


def _with_range(df: DataFrame, column: str, splits: list[float], name: str) -> DataFrame:
    """Add ``name``: how many of the ascending ``splits`` are at most ``column``; 0 for null."""
    from pyspark.ml.feature import Bucketizer

    if not splits:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_order_value", outputCol="_bucket")
    out = bucketizer.transform(df.withColumn("_order_value", F.coalesce(F.col(column).cast("double"), F.lit(-math.inf))))
    return out.withColumn(name, F.col("_bucket").cast("bigint")).drop("_order_value", "_bucket")


def running_aggregate(df: DataFrame, keys, order, value: Column | str, op: str, out: str,
                      exclusive: bool = False, dedup_on: str | None = None,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, min_chunks: int | None = None,
                      stats: tuple[int, int, int] | None = None) -> DataFrame:
    """Add ``out``: the running ``op`` (max, min, sum) of ``value`` along ``order`` per key.

    ``exclusive`` leaves the row itself out (rows strictly before it).
    ``dedup_on`` names a column whose equal values mark exact copies; the
    rows are then collapsed to one per copy group by a hash ``distinct``
    (map-side, before the shuffle), so pass only the columns needed.
    """
    keys, order = list(keys), [order] if isinstance(order, str) else list(order)
    agg = _AGGS[op]
    val = F.col(value) if isinstance(value, str) else value
    # Ranges are cut on the rows as delivered: a copy gets the same range id
    # as its original, so collapsing copies afterwards loses nothing.
    tie = order[1] if len(order) > 1 and isinstance(df.schema[order[1]].dataType, NumericType) else None
    df, chunked = assign_chunks(df.withColumn("_val", val), keys, order[0], rows_per_chunk, min_chunks=min_chunks,
                                stats=stats, tie_col=tie)
    if dedup_on:
        df = df.distinct()
    part = [*keys, "_chunk"] if chunked else keys
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    local = df.withColumn("_local", agg("_val").over(frame))
    if not chunked:
        # Every key fits one task: the window alone is the answer.
        return local.withColumn(out, F.col("_local")).drop("_val", "_local", "_chunk")

    # Offsets from earlier chunks: a window over the small per-chunk table
    # (at most rows / rows_per_chunk + keys + min_chunks rows).
    totals = local.groupBy(*part).agg(agg("_val").alias("_tot"))
    chunk_w = (Window.partitionBy(*keys) if keys else Window).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, agg("_tot").over(chunk_w).alias("_off"))
    joined = local.join(offsets, on=part, how="left")

    if op == "max":
        combined = F.greatest("_off", "_local")
    elif op == "min":
        combined = F.least("_off", "_local")
    else:
        combined = F.when(F.col("_off").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(
            F.coalesce("_off", F.lit(0)) + F.coalesce("_local", F.lit(0))
        )
    return joined.withColumn(out, combined).drop("_val", "_local", "_off", "_chunk")
