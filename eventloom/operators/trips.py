"""Trips and side-by-side readings along each vehicle's time.

Both follow a vehicle through its whole history without gathering it in one
task: rows are worked on per vehicle and span of time, and only a small table
with a few rows a span is carried along the vehicle. A placeholder id that
mixes very many units is thereby spread over its spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.time import window_start
from eventloom.operators.conform import valid_rows
from eventloom.operators.windows import last_arrivals

HOUR_MS = 3_600_000


def trips(df: DataFrame, gap_ms: int = 300_000, span_ms: int = HOUR_MS) -> DataFrame:
    """``vin, tripStart, tripEnd, readings, max_speed, distance_m``: a silence above ``gap_ms`` ends a trip.

    Of rows with the same vehicle and millisecond the last arrival counts. A
    reading's speed in km/h holds until the next reading of the trip; an
    unknown speed adds no distance.
    """
    return joined_trips(trip_parts(df, gap_ms, span_ms), gap_ms)


def trip_parts(df: DataFrame, gap_ms: int = 300_000, span_ms: int = HOUR_MS) -> DataFrame:
    """Trips within each vehicle's span of time, with what is needed to join them across spans.

    A span's parts depend on its own rows alone.
    """
    rows = last_arrivals(valid_rows(df).select("vin", "eventTime", "seq", "speed"), ["vin"], "eventTime", ["seq"])
    rows = rows.withColumn("span", window_start("eventTime", span_ms))
    within = Window.partitionBy("vin", "span").orderBy("eventTime")
    rows = rows.withColumn("pause", F.lead("eventTime").over(within) - F.col("eventTime"))
    rows = rows.withColumn("part", F.count(F.when(F.col("pause") > gap_ms, 1)).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.groupBy("vin", "span", "part").agg(
        F.min("eventTime").alias("start"), F.max("eventTime").alias("end"), F.count("*").alias("readings"), F.max("speed").alias("speed"),
        F.sum(F.when(F.col("pause") <= gap_ms, F.col("speed") * F.col("pause"))).alias("covered"), F.max_by("speed", "eventTime").alias("last_speed"))


def joined_trips(parts: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Whole trips, as ``trips`` returns them, from the parts in all spans."""
    # A span has one part more than it has silences; parts that meet at a span's end are one trip.
    along = Window.partitionBy("vin").orderBy("start")
    pause = F.col("start") - F.lag("end").over(along)
    parts = parts.withColumn("lead_in", F.when(pause <= gap_ms, pause))
    parts = parts.withColumn("lead_run", F.col("lead_in") * F.lag("last_speed").over(along))
    parts = parts.withColumn("trip", F.count(F.when(F.col("lead_in").isNull(), 1)).over(along))
    km_h_ms = F.coalesce(F.sum("covered"), F.lit(0)) + F.coalesce(F.sum("lead_run"), F.lit(0))
    return parts.groupBy("vin", "trip").agg(
        F.min("start").alias("tripStart"), F.max("end").alias("tripEnd"), F.sum("readings").alias("readings"),
        F.max("speed").alias("max_speed"), (km_h_ms / 3600).alias("distance_m")).drop("trip")


def latest_readings(feeds: dict[str, DataFrame], span_ms: int = HOUR_MS) -> DataFrame:
    """Each feed's last known reading at every moment at which a vehicle reported.

    ``feeds`` maps a name to its rows; the result has ``vin, eventTime`` and
    ``<name>_time, <name>_speed, <name>_distance`` for each. A reading is taken
    whole and counts however old it is.
    """
    def readings(name: str, feed: DataFrame) -> DataFrame:
        rows = valid_rows(feed).select("vin", "eventTime", "seq", F.struct(F.col("eventTime").alias("time"), "speed", "distance").alias("reading"))
        return rows.withColumn("feed", F.lit(name))

    rows = None
    for name, feed in feeds.items():
        rows = readings(name, feed) if rows is None else rows.unionByName(readings(name, feed))
    of = {name: F.col("feed") == name for name in feeds}
    moments = rows.groupBy("vin", "eventTime").agg(*[F.max_by(F.when(of[n], F.col("reading")), F.when(of[n], F.col("seq"))).alias(n) for n in feeds])
    moments = moments.withColumn("span", window_start("eventTime", span_ms))

    within = Window.partitionBy("vin", "span").orderBy("eventTime")
    ends = moments.groupBy("vin", "span").agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), F.col("eventTime"))).alias(n) for n in feeds])
    earlier = Window.partitionBy("vin").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("vin", "span", *[F.last(n, ignorenulls=True).over(earlier).alias(f"{n}_before") for n in feeds])
    known = moments.select("vin", "span", "eventTime", *[F.last(n, ignorenulls=True).over(within).alias(n) for n in feeds]).join(ends, ["vin", "span"])
    last = {n: F.coalesce(n, f"{n}_before") for n in feeds}
    return known.select("vin", "eventTime", *[last[n][field].alias(f"{n}_{field}") for n in feeds for field in ("time", "speed", "distance")])


def outages(feeds: dict[str, DataFrame], silence_ms: int = 60_000, gap_ms: int = 300_000) -> DataFrame:
    """``vin, feed, outageStart, outageEnd, tripStart, missed``: a feed silent for over ``silence_ms`` while others reported.

    Trips end where the vehicle is silent for over ``gap_ms``; they bound
    the outages. ``missed`` counts the moments at which the vehicle reported in
    between. Silences reach across spans of ``silence_ms``, so each feed's first
    and last moment in a span are all that is carried along a vehicle.
    """
    rows = None
    for name, feed in feeds.items():
        own = valid_rows(feed).select("vin", "eventTime", F.lit(name).alias("feed"))
        rows = own if rows is None else rows.unionByName(own)
    moments = rows.groupBy("vin", "eventTime").agg(*[F.max(F.col("feed") == n).alias(n) for n in feeds])
    moments = moments.withColumn("span", window_start("eventTime", silence_ms))
    place = F.row_number().over(Window.partitionBy("vin", "span").orderBy("eventTime"))
    moments = moments.withColumn("at", F.struct(F.col("eventTime").alias("time"), place.cast("long").alias("place")))

    ends = [f(F.when(F.col(n), F.col("at"))).alias(f"{n}_{end}") for n in feeds for end, f in (("first", F.min), ("last", F.max))]
    spans = moments.groupBy("vin", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), *ends)
    along = Window.partitionBy("vin").orderBy("span")
    before = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pause, next_pause = F.col("first.time") - F.lag("last.time").over(along), F.lead("first.time").over(along) - F.col("last.time")
    spans = spans.withColumns({
        "before": before,
        "trip_first": F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col("first")),
        "trip_last": F.when(F.coalesce(next_pause > gap_ms, F.lit(True)), F.col("last")),
    })
    spans = spans.withColumn("tripStart", F.max("trip_first.time").over(along))
    marks = F.explode(F.array(*[F.struct(F.lit(n).alias("feed"), F.array(f"{n}_first", f"{n}_last", "trip_first", "trip_last").alias("at")) for n in feeds]))
    marks = spans.select("vin", "tripStart", "before", marks.alias("m")).select("vin", "tripStart", "before", "m.feed", F.explode(F.array_distinct("m.at")).alias("at"))
    marks = marks.where("at is not null").select("vin", "feed", "tripStart", F.col("at.time").alias("time"), (F.col("before") + F.col("at.place")).alias("place"))
    marked = Window.partitionBy("vin", "feed").orderBy("time")
    found = marks.select("vin", "feed", F.lag("time").over(marked).alias("outageStart"), F.col("time").alias("outageEnd"), "tripStart",
                         (F.col("place") - F.lag("place").over(marked) - 1).alias("missed"))
    return found.where((F.col("outageEnd") - F.col("outageStart") > silence_ms) & (F.col("missed") > 0))
