"""Clocks against each other: offsets between feeds, and how arrival lags develop from day to day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.time import window_start
from eventloom.operators.conform import valid_rows
from eventloom.sources.sinks import write_table

DAY_MS = 86_400_000


def feed_clock_offset(reference: DataFrame, feeds: dict[str, DataFrame], reach_ms: int = 250, span_ms: int = 60_000) -> DataFrame:
    """``vin, feed, dayStart, readings, paired, offset_ms``: each feed's clock against the reference feed's.

    A reading is paired with the vehicle's nearest reference reading within
    ``reach_ms``, the earlier on a tie; the offset is the median distance. A
    vehicle's time is cut into spans, so that one id shared by very many units
    is spread out; a reference reading near a span's edge counts in both spans.
    """
    time = F.col("eventTime")
    spans = F.array_distinct(F.array(*[window_start(t, span_ms) for t in (time - reach_ms, time, time + reach_ms)]))
    rows = valid_rows(reference).select("vin", "eventTime").distinct().withColumn("feed", F.lit(None).cast("string")).withColumn("span", F.explode(spans))
    for name, feed in feeds.items():
        own = valid_rows(feed).select("vin", "eventTime").distinct()
        rows = rows.unionByName(own.withColumn("feed", F.lit(name)).withColumn("span", window_start("eventTime", span_ms)))
    along = Window.partitionBy("vin", "span")
    known = F.when(F.col("feed").isNull(), time)
    # Rows of the same millisecond belong to both frames.
    before = time - F.max(known).over(along.orderBy(time))
    after = F.min(known).over(along.orderBy(time.desc())) - time
    rows = rows.withColumns({"before": before, "after": after}).where("feed is not null")
    nearest = F.when(F.col("after") < F.coalesce("before", F.col("after") + 1), -F.col("after")).otherwise(F.col("before"))
    rows = rows.withColumn("offset", F.when(F.abs(nearest) <= reach_ms, nearest))
    # A median keeps a count of each distinct offset only, and of those there are few.
    return rows.groupBy("vin", "feed", window_start("eventTime", DAY_MS).alias("dayStart")).agg(
        F.count("*").alias("readings"), F.count("offset").alias("paired"), F.median("offset").alias("offset_ms"))


def lag_summary(rows: DataFrame, accuracy: int = 16_384) -> DataFrame:
    """``source, rows, max_lag, lags`` of one day's feed rows; ``lags`` is a KLL sketch of arrival minus event time.

    Copies of a row count once. With the default accuracy a quantile's rank is
    off by less than 0.05% of the rows, also after merging.
    """
    lag = F.unix_micros("arrival_ts") / F.lit(1000.0) - F.col("eventTime")
    lags = valid_rows(rows).select("source", "seq", lag.alias("lag")).distinct()
    return lags.groupBy("source").agg(F.count("*").alias("rows"), F.max("lag").alias("max_lag"), F.kll_sketch_agg_double("lag", F.lit(accuracy)).alias("lags"))


def summarise_day(rows: DataFrame, day: dt.date, path: str) -> None:
    """Store the lag summary of the rows that arrived on a UTC day, in place of any earlier one of that day."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    arrived = (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(start + dt.timedelta(days=1)))
    write_table(lag_summary(rows.where(arrived)), f"{path}/dayStart={int(start.timestamp()) * 1000}", mode="overwrite")


def lag_history(spark: SparkSession, path: str, quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Per feed and day: its rows, and count, greatest lag and lag quantiles over all days so far, from the stored summaries."""
    days = spark.read.parquet(path).withColumn("dayStart", F.col("dayStart").cast("bigint"))
    earlier = days.select(F.col("source").alias("of"), F.col("dayStart").alias("day"), F.col("rows").alias("n"), "max_lag", "lags")
    # One small row a feed and day, each with those before it.
    so_far = days.select("source", "dayStart", "rows").join(earlier, (F.col("source") == F.col("of")) & (F.col("day") <= F.col("dayStart")))
    merged = so_far.groupBy("source", "dayStart", "rows").agg(
        F.sum("n").alias("rows_to_date"), F.kll_merge_agg_double("lags").alias("lags"), F.max("max_lag").alias("max_to_date"))
    names = ["p" + format(q, "g").split(".")[1].ljust(2, "0") for q in quantiles]
    return merged.select("source", "dayStart", "rows", "rows_to_date",
                         *[F.kll_sketch_get_quantile_double("lags", F.lit(float(q))).alias(n) for q, n in zip(quantiles, names)], "max_to_date")
