"""Chunked running aggregates against plain loops, with hot keys split into many chunks."""

import random

import pytest
from pyspark.sql import functions as F

from eventloom.operators.lateness import delivery_watermark, out_of_order_rows, window_close_latency
from eventloom.operators.running import bounded_running_total, running_distance
from eventloom.operators.scan import running_aggregate

FEED = "seq long, vin string, source string, eventTime long, speed int"


def _feed_rows(seed: int, n: int = 400):
    """Rows with one hot key (about a third), copies of some rows, nulls and out-of-order times."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.randint(1, 3)
        vin = "HOT" if rnd.random() < 0.35 else f"v{rnd.randint(0, 5)}"
        src = rnd.choice(["CAN", "IIS", "SMS"])
        t = 1000 + seq * 10 + rnd.choice([0, 0, 0, -500, -4000, 70_000])
        speed = rnd.choice([None, 0, 5, 50, 100])
        rows.append((seq, vin, src, t, speed))
        if rnd.random() < 0.05:
            rows.append((seq, vin, src, t, speed))  # an exact copy, as a redelivery
    return rows


@pytest.mark.parametrize("chunk", [1, 7, 50, 10_000])
def test_running_max_exclusive_matches_loop(spark, chunk):
    rows = _feed_rows(1)
    df = spark.createDataFrame(rows, FEED)
    got = running_aggregate(df, keys=[], order=["seq"], value="eventTime", op="max", out="m",
                            exclusive=True, dedup_on="seq", rows_per_chunk=chunk)
    got = {r.seq: r.m for r in got.collect()}
    want, best = {}, None
    for seq, *_ , t, _s in sorted(set(rows)):
        want[seq] = best
        best = t if best is None else max(best, t)
    assert got == want


@pytest.mark.parametrize("chunk", [1, 9, 10_000])
def test_keyed_running_sum_matches_loop(spark, chunk):
    rows = _feed_rows(2)
    df = spark.createDataFrame(rows, FEED)
    got = {r.seq: r.distance_run for r in running_distance(df, rows_per_chunk=chunk).collect()}
    want, totals = {}, {}
    for seq, vin, src, t, speed in sorted(set(rows), key=lambda r: (r[1], r[2], r[3], r[0])):
        totals[(vin, src)] = totals.get((vin, src), 0) + (speed or 0)
        want[seq] = totals[(vin, src)] / 3.6
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("chunk", [1, 5, 10_000])
def test_out_of_order_and_watermark_match_loop(spark, chunk):
    rows = _feed_rows(3)
    df = spark.createDataFrame(rows, FEED)
    got = {r.source: (r.rows, r.out_of_order) for r in out_of_order_rows(df, rows_per_chunk=chunk).collect()}
    want, best = {}, {}
    for seq, vin, src, t, _ in sorted(set(rows)):
        k = (vin, src)
        n, ooo = want.get(src, (0, 0))
        want[src] = (n + 1, ooo + (1 if k in best and best[k] > t else 0))
        best[k] = max(best.get(k, t), t)
    assert got == want

    wm = {r.seq: (r.watermark, r.late) for r in delivery_watermark(df, 1000, rows_per_chunk=chunk).collect()}
    best = None
    for seq, vin, src, t, _ in sorted(set(rows)):
        w = None if best is None else best - 1000
        late = w is not None and (t - t % 100) + 100 <= w
        assert wm[seq] == (w, late)
        best = t if best is None else max(best, t)


def test_window_close_latency_matches_loop(spark):
    rows = _feed_rows(4, 200)
    schema = FEED + ", arrival_ts timestamp"
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    rows_ts = [r + (base + dt.timedelta(milliseconds=r[0]),) for r in rows]
    df = spark.createDataFrame(rows_ts, schema)
    got = {(r.vin, r.windowStart): r.close_arrival for r in window_close_latency(df, 1000, 100, rows_per_chunk=3).collect()}
    ordered = sorted(set(rows_ts))
    for (vin, ws), close in got.items():
        threshold = ws + 100 + 1000
        first = next((r for r in ordered if r[3] >= threshold), None)
        assert close == (first[5] if first else None)


def _clamp_loop(rows, start=50, lo=0, hi=100):
    out, level = {}, {}
    for step_id, vin, t, d in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        cur = level.get(vin, start)
        cur = min(hi, max(lo, cur + (d or 0)))
        level[vin] = cur
        out[step_id] = cur
    return out


@pytest.mark.parametrize("chunk", [1, 2, 13, 10_000])
def test_bounded_running_total_matches_loop(spark, chunk):
    rnd = random.Random(chunk)
    rows = []
    for i in range(300):
        vin = "HOT" if rnd.random() < 0.5 else f"v{rnd.randint(0, 3)}"
        rows.append((i, vin, rnd.randint(0, 200), rnd.choice([-5, 5, 5, 0, 10, -10, 50, -50, None])))
    df = spark.createDataFrame(rows, "step_id long, vin string, eventTime long, delta int")
    got = {r.step_id: r.level for r in bounded_running_total(df, rows_per_chunk=chunk).collect()}
    assert got == _clamp_loop(rows)


def test_clamp_is_not_a_clamped_sum():
    rows = [(0, "a", 0, 60), (1, "a", 1, -30)]
    assert _clamp_loop(rows)[1] == 70  # 50 -> 100 (clamped) -> 70; a clamped sum would give 80


def test_hot_key_split_on_large_order_values(spark):
    # Sequence numbers near 1.7e17, as ingest sequences built from clock readings are.
    base = 171_495_368_844_634_900
    rows = [(base + i * 4_000_000_000_000_003, "HOT" if i % 3 else "v1", "CAN", 1000 + (i * 7919) % 5000, 5) for i in range(300)]
    df = spark.createDataFrame(rows, FEED)
    got = {r.source: (r.rows, r.out_of_order) for r in out_of_order_rows(df, rows_per_chunk=10).collect()}
    want = {r.source: (r.rows, r.out_of_order) for r in out_of_order_rows(df, rows_per_chunk=10_000).collect()}
    assert got == want


def test_quantile_chunks_cut_a_burst_finely(spark):
    from eventloom.operators.scan import quantile_chunks

    # Sequences mostly spread out, with half of all rows packed into a narrow burst.
    seqs = [i * 1_000_000 for i in range(2000)] + [500_000_000 + i for i in range(2000)]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    sizes = [r["count"] for r in quantile_chunks(df, "seq", 16).groupBy("_chunk").count().collect()]
    assert quantile_chunks(df, "seq", 2, rows_per_chunk=250).select("_chunk").distinct().count() >= 12
    assert len(sizes) >= 12 and max(sizes) <= 2 * len(seqs) / 16
    ordered = sorted((r.seq, r._chunk) for r in quantile_chunks(df, "seq", 16).collect())  # monotone
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_a_stuck_clock_is_split_over_chunks(spark):
    from eventloom.operators.scan import assign_chunks

    # One vehicle whose clock stands still for most of its rows.
    rows = [(i, "HOT", "CAN", 1000 if i % 10 else i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, FEED)
    cut, split = assign_chunks(df, ["vin"], "eventTime", 250, tie_col="seq")
    sizes = [r["count"] for r in cut.groupBy("_chunk").count().collect()]
    assert split and max(sizes) <= 600
    placed = sorted((r.eventTime, r.seq, r._chunk) for r in cut.collect())
    assert all(a[2] <= b[2] for a, b in zip(placed, placed[1:]))
    got = {r.seq: r.distance_run for r in running_distance(df, rows_per_chunk=250).collect()}
    total = 0
    for seq, _, _, _, speed in sorted(rows, key=lambda r: (r[3], r[0])):
        total += speed
        assert got[seq] == total / 3.6
    steps = df.select(F.col("seq").alias("step_id"), "vin", "eventTime", (F.col("speed").cast("int") * 9 - 27).alias("delta"))
    levels = {r.step_id: r.level for r in bounded_running_total(steps, rows_per_chunk=250).collect()}
    assert levels == _clamp_loop([tuple(r) for r in steps.collect()])
