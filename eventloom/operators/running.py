"""Running measures per key: a running total, and a level rebuilt from changes.

Both follow the chunked two-level plan of ``eventloom.operators.scan`` so a
key with billions of rows is split across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.conform import valid_rows
from eventloom.operators.scan import DEFAULT_ROWS_PER_CHUNK, assign_chunks, running_aggregate
from eventloom.session import ensure_checkpoint_dir


def running_distance(df: DataFrame, keys=("vin", "source"), order=("eventTime", "seq"), speed: str = "speed",
                     divisor: float = 3.6, seq: str = "seq", out: str = "distance_run",
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Distance as the running sum of speed per key, each reading counting as one second.

    The integers are summed and divided once, so the result does not depend
    on how rows are split. A null speed adds nothing; exact copies count once.
    """
    rows = valid_rows(df, ("vin",), order[0])
    summed = running_aggregate(rows, keys=list(keys), order=list(order), value=F.coalesce(F.col(speed), F.lit(0)),
                               op="sum", out="_sum", dedup_on=seq, rows_per_chunk=rows_per_chunk)
    return summed.withColumn(out, F.col("_sum").cast("double") / F.lit(divisor)).drop("_sum")


# --- level rebuilt from changes, clamped at every step -----------------------
#
# A run of steps x -> clamp(x + d, lo, hi) is itself x -> min(h, max(l, x + a))
# for some (a, l, h); appending a step d gives (a + d, clamp(l + d), clamp(h + d)).
# Each chunk of a key computes these prefixes for its rows; the chunks' totals
# are folded in order to get each chunk's starting level; the level of a row
# is then its prefix applied to its chunk's start.

_PREFIX_SCHEMA = ("_k string, _chunk bigint, _t bigint, _id bigint, _a bigint, _l bigint, _h bigint, "
                  "_ta bigint, _tl bigint, _th bigint")
_START_SCHEMA = "_k string, _chunk bigint, _start bigint"


def clamped_prefixes(deltas: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """``(a, l, h)`` of the first 1, 2, 3, ... steps, composed in doubling strides."""
    a, l, h = np.stack([deltas, np.full(len(deltas), lo), np.full(len(deltas), hi)]).astype(np.int64)
    stride = 1
    while stride < len(deltas):
        # Each run of steps comes after the run that ends where it begins.
        low = np.clip(l[:-stride] + a[stride:], l[stride:], h[stride:])
        high = np.clip(h[:-stride] + a[stride:], l[stride:], h[stride:])
        a[stride:], l[stride:], h[stride:] = a[stride:] + a[:-stride], low, high
        stride *= 2
    return np.stack([a, l, h])


def _prefix_function(lo: int, hi: int):
    def prefixes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "_id"], kind="mergesort")
        found = clamped_prefixes(pdf["_d"].fillna(0).to_numpy(np.int64), lo, hi)
        # The chunk's own total (its last prefix) rides along on every row.
        out = pdf[["_k", "_chunk", "_t", "_id"]].reset_index(drop=True)
        return out.assign(**dict(zip(["_a", "_l", "_h"], found)), **dict(zip(["_ta", "_tl", "_th"], found[:, -1])))
    return prefixes


def _fold_function(start: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        level, starts = start, []
        for a, l, h in zip(pdf["_a"].tolist(), pdf["_l"].tolist(), pdf["_h"].tolist()):
            starts.append(level)
            level = min(h, max(l, level + a))
        return pd.DataFrame({"_k": pdf["_k"].to_numpy(), "_chunk": pdf["_chunk"].to_numpy(), "_start": starts})
    return fold


def bounded_running_total(df: DataFrame, key: str = "vin", order=("eventTime", "step_id"), delta: str = "delta",
                          start: int = 50, lo: int = 0, hi: int = 100, out: str = "level",
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Level per key rebuilt from a column of changes, clamped to ``[lo, hi]`` at every step.

    Rows are ordered by ``order`` (time, then a unique id); a null change
    leaves the level as it is. Requires ``lo <= start <= hi``.
    """
    if not lo <= start <= hi:
        raise ValueError("start must lie within [lo, hi]")
    t, rid = order
    rows = valid_rows(df, (key,), t)
    base = rows.select(F.col(key).alias("_k"), F.col(t).alias("_t"), F.col(rid).alias("_id"),
                       F.col(delta).alias("_d"))
    base, _ = assign_chunks(base, ["_k"], "_t", rows_per_chunk, tie_col="_id")
    # The prefixes are read twice, so they are written once.
    ensure_checkpoint_dir(df.sparkSession)
    prefixes = base.groupBy("_k", "_chunk").applyInPandas(_prefix_function(lo, hi), _PREFIX_SCHEMA).checkpoint()
    # One row per chunk, combined map-side: only chunk totals are shuffled.
    totals = prefixes.groupBy("_k", "_chunk").agg(
        F.max("_ta").alias("_a"), F.max("_tl").alias("_l"), F.max("_th").alias("_h")
    )
    starts = totals.groupBy("_k").applyInPandas(_fold_function(start), _START_SCHEMA)
    leveled = prefixes.join(starts, on=["_k", "_chunk"], how="left")
    level = F.least(F.col("_h"), F.greatest(F.col("_l"), F.col("_start") + F.col("_a"))).cast("int")
    return leveled.select(F.col("_id").alias(rid), F.col("_k").alias(key), F.col("_t").alias(t), level.alias(out))
