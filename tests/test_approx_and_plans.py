"""Approximate jobs within their error bounds, and the shape of the physical plans."""

import re

from pyspark.sql import functions as F

from eventloom.plans import feeds, feeds_sql
from eventloom.testing import duckdb_rows


def test_hourly_distinct_times_within_bounds(spark, sf001):
    got = {(r.vin, r.hourStart): r.distinct_times for r in feeds.hourly_distinct_times_approx(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, feeds_sql.HOURLY_DISTINCT_TIMES_EXACT)
    exact = {(v, h): n for v, h, n in exact}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.1 * n, k


def test_arrival_lag_quantiles_rank_error(spark, sf001):
    rows = feeds.valid_feed_rows(spark, sf001).select(
        "seq", "source", (F.unix_micros("arrival_ts") / 1000.0 - F.col("eventTime")).alias("lag")).distinct()
    lags = {}
    for r in rows.collect():
        lags.setdefault(r.source, []).append(r.lag)
    for r in feeds.arrival_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r.source])
        n = len(values)
        assert r.rows == n and r.max_lag == values[-1]
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.001 * n <= q * n <= hi + 0.001 * n, (r.source, q)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_keeps_last_arrivals_map_side_before_any_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feeds.merged_timeline(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # The window shuffle, on top, partitions on (vin, windowStart) only.
    assert re.search(r"hashpartitioning\(vin#\d+, windowStart#\d+L?, \d+\)", exchanges[0])
    # Below the lower exchange each map task keeps only the last arrival of each key and time.
    lower = plan[plan.index(exchanges[1]):]
    assert "SortAggregate" in lower
    assert plan.count("Sort [") == 3  # before and after the lower shuffle, and for the window
    assert "Python" not in plan and "ArrowEval" not in plan


def test_replay_filter_reaches_the_scan(spark, sf001):
    from eventloom.plans.backfill import merged_feeds

    cond = (F.col("eventTime") >= 1_715_040_000_000) & (F.col("eventTime") < 1_715_126_400_000)
    plan = _plan(merged_feeds(spark, sf001, 100, where=cond))
    assert plan.count("GreaterThanOrEqual(eventTime,1715040000000)") == 3


def test_log_trace_is_a_top_k(spark, sf001):
    from eventloom.plans import logs

    plan = _plan(logs.log_input_trace(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_watermark_scan_has_no_single_partition_window_over_rows(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feeds.watermark_bounded(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The only un-keyed window runs over the small per-chunk table, after an aggregate.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "Exchange" in line
    assert "hashpartitioning(_chunk" in plan
    assert "NestedLoop" not in plan


def test_replay_read_back_prunes_partitions(spark, sf001, scratch):
    from eventloom.plans import backfill

    out = backfill.replay_range(spark, sf001, f"{scratch}/t", 1_715_040_000_000, 1_715_126_400_000)
    assert "PartitionFilters: [isnotnull(day" in out._jdf.queryExecution().executedPlan().toString()


def test_window_aggregates_combine_map_side(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [_plan(feeds.window_sort(spark, sf001)), _plan(feeds.window_distinct_count(spark, sf001)),
                 _plan(feeds.hourly_distinct_times_approx(spark, sf001))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan, shuffles in zip(plans, (2, 1, 1)):  # sorting first keeps one row a millisecond
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert len(exchanges) == shuffles
        assert "partial_" in plan[plan.index(exchanges[-1]):]  # the partial aggregate runs before the shuffle
        assert "Python" not in plan


def test_dedup_jobs_collapse_copies_before_the_key_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [_plan(feeds.dedup_last_wins(spark, sf001)), _plan(feeds.dedup_losers(spark, sf001))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan in plans:
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert any(re.search(r"hashpartitioning\(vin#\d+, eventTime#\d+L?, \d+\)", e) for e in exchanges)
        assert "Aggregate" in plan[plan.index(exchanges[-1]):]  # a partial aggregate in each map task
