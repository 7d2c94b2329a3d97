"""Jobs over the stored telemetry feeds, each a function of ``(spark, base_dir)``.

``base_dir`` holds the tables ``can_feed``, ``iis_feed``, ``sms_feed`` and
``speed_steps``. Jobs that must write a table write it below the session's
work root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import audit, clocks, lateness, logs, running, trips, windows
from eventloom.operators.conform import (
    feed_validate as _feed_validate, keyed_tumbling_window as _keyed_window, source_conform as _conform,
    timestamp_normalize as _ts_normalize, union_streams as _union, valid_rows,
)
from eventloom.operators.records import readings_on_both_sides
from eventloom.plans import backfill
from eventloom.session import ensure_checkpoint_dir, fresh_path
from eventloom.sources.feeds import read_feeds, read_table
from eventloom.sources.sinks import drain, write_table

WINDOW_MS = 100
MERGE_DELAY_MS = 60_100


def united(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three feeds united by column name (lazy)."""
    return _union(*read_feeds(spark, base_dir))


def source_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IIS feed stamped as source IIS, type 2, attr21 = 1, clock moved back 1 ms."""
    iis = read_table(spark, base_dir, "iis_feed")
    out = _conform(iis, "IIS", 2, {"attr21": 1}, offset_ms=-1)
    return out.select("seq", "vin", "speed", "distance", "eventTime", "sourceType", "source", "attr21", "arrival_ts")


def union_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the three feeds, matched by column name."""
    return united(spark, base_dir)


def keyed_tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid feed row with its vehicle and 100 ms window."""
    return _keyed_window(united(spark, base_dir), WINDOW_MS)


def invalid_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows without a vehicle or an event time (lazy)."""
    return _feed_validate(united(spark, base_dir))


def quarantine_invalid_feed_rows(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the rows the merge leaves out to a quarantine table."""
    write_table(invalid_feed_rows(spark, base_dir), out_path)


def feed_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows without a vehicle or an event time, written to a quarantine table and read back."""
    path = fresh_path(spark, "feed-quarantine")
    quarantine_invalid_feed_rows(spark, base_dir, path)
    return spark.read.parquet(path)


def timestamp_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMS device clock text parsed strictly; the arrival time stands in when it fails."""
    sms = read_table(spark, base_dir, "sms_feed")
    out = _ts_normalize(sms, "device_time", fallback=F.col("arrival_ts"))
    return out.select("seq", "device_time", "device_ts", "parse_failed")


def timestamp_normalize_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMS device clock text parsed like the legacy lenient parser (milliseconds, rollover)."""
    sms = read_table(spark, base_dir, "sms_feed")
    out = _ts_normalize(sms, "device_time", fallback=F.col("arrival_ts"), fraction="lenient_millis")
    return out.select("seq", "device_time", "device_ts", "parse_failed")


def merged_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill merge of the three feeds into the ordered, numbered timeline (lazy)."""
    return backfill.merged_feeds(spark, base_dir, WINDOW_MS)


def merge_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backfill merge written as the timeline table, read back."""
    path = fresh_path(spark, "timeline")
    backfill.merge_job(spark, base_dir, path, WINDOW_MS)
    return backfill.read_timeline(spark, path)


REPLAY_DAY = (1_715_040_000_000, 1_715_126_400_000)  # 2024-05-07 UTC


def merge_ordered_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flashback replay of one past day (2024-05-07 UTC) into the timeline table."""
    path = fresh_path(spark, "timeline-replay")
    return backfill.replay_range(spark, base_dir, path, *REPLAY_DAY, size_ms=WINDOW_MS)


UPSERT_CUTOFF = "2024-05-08T00:00:00Z"


def merge_ordered_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill rows that arrived before the cutoff, then upsert the windows later rows touch."""
    path = fresh_path(spark, "timeline-upsert")
    return backfill.upsert_groups_job(spark, base_dir, path, UPSERT_CUTOFF, WINDOW_MS)


def dedup_last_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per vehicle and millisecond: the last arrival."""
    return windows.dedup_last_wins(united(spark, base_dir))


def dedup_losers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows replaced by a later arrival, with the row that replaced each."""
    return windows.dedup_losers(united(spark, base_dir)).select(
        "seq", "vin", "eventTime", "source", "winner_seq", "winner_source"
    )


def dedup_loss_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaced rows counted by the feed that lost and the feed that won."""
    losers = windows.dedup_losers(united(spark, base_dir))
    return losers.groupBy(F.col("source").alias("lost_source"), "winner_source").agg(F.count(F.lit(1)).alias("rows"))


def window_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each surviving row in its vehicle window."""
    return windows.window_sequence(united(spark, base_dir), WINDOW_MS)


def window_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors of each vehicle window as time-ordered lists."""
    return windows.window_sort(united(spark, base_dir), WINDOW_MS)


def window_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct event times per vehicle window."""
    return windows.window_distinct_count(united(spark, base_dir), WINDOW_MS)


def window_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many vehicle windows hold each number of distinct times."""
    return windows.window_size_histogram(united(spark, base_dir), WINDOW_MS)


def hourly_distinct_times_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reporting milliseconds per vehicle and hour."""
    return windows.distinct_times_approx(united(spark, base_dir), 3_600_000)


def drain_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the backfill merge, store nothing, report the rows that passed."""
    n = drain(merged_timeline(spark, base_dir))
    return spark.createDataFrame([(n,)], "rows bigint")


def input_tap_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """An audit line for every row entering the window stage (lazy)."""
    return audit.stage_audit_tap(united(spark, base_dir))


def output_tap_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """An audit line for every merged output row (lazy)."""
    return audit.output_audit_tap(backfill.merged_feeds(spark, base_dir, WINDOW_MS))


def window_size_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """An audit line per vehicle window with its number of distinct times (lazy)."""
    return audit.window_size_tap(united(spark, base_dir), WINDOW_MS)


def stage_audit_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input rows tapped into the audit log at WARN; returns ``seq, message`` as logged."""
    path = fresh_path(spark, "audit-input")
    audit.append_audit(input_tap_lines(spark, base_dir), path, "WARN", "Watermarking")
    return spark.read.parquet(path).select(F.col("log_seq").alias("seq"), "message")


def stage_audit_tap_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged rows tapped into the audit log at WARN; returns ``vin, eventTime, message``."""
    path = fresh_path(spark, "audit-output")
    ensure_checkpoint_dir(spark)
    merged = backfill.merged_feeds(spark, base_dir, WINDOW_MS)
    # The lines feed both the audit log and the result: materialise them once.
    lines = audit.output_audit_tap(merged, carry=("seq", "vin", "eventTime")).checkpoint(eager=True)
    audit.append_audit(lines, path, "WARN", "Window")
    return lines.select("vin", "eventTime", "message")


def window_size_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sizes tapped into the audit log at INFO; returns ``vin, windowStart, message``."""
    path = fresh_path(spark, "audit-sizes")
    ensure_checkpoint_dir(spark)
    sizes = window_size_lines(spark, base_dir).checkpoint(eager=True)
    audit.append_audit(sizes, path, "INFO", "Window")
    return sizes.select("vin", "windowStart", "message")


def audit_merge_job(spark: SparkSession, base_dir: str, audit_path: str, out_path: str) -> None:
    """The backfill merge with its taps: input, window-row, output and window-size lines go to the audit table."""
    rows = united(spark, base_dir)
    audit.append_audit(audit.stage_audit_tap(rows), audit_path, "WARN", "Watermarking")
    merged = backfill.merged_feeds(spark, base_dir, WINDOW_MS)
    backfill.write_timeline(merged, out_path)
    timeline = backfill.read_timeline(spark, out_path)
    audit.append_audit(audit.merged_row_taps(timeline), audit_path, F.col("level"), "Window")
    audit.append_audit(audit.merged_size_taps(timeline), audit_path, "INFO", "Window")


def watermark_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark at each valid row's delivery (60,100 ms delay)."""
    return lateness.watermark_bounded(united(spark, base_dir), MERGE_DELAY_MS)


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a streaming merge would drop as late, and by how much (lazy)."""
    return lateness.late_row_report(united(spark, base_dir), MERGE_DELAY_MS, WINDOW_MS)


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows written to a side table and read back."""
    path = fresh_path(spark, "late-rows")
    late_rows_job(spark, base_dir, path)
    return spark.read.parquet(path)


def late_rows_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows per feed and event hour."""
    return lateness.late_rows_by_bucket(united(spark, base_dir), MERGE_DELAY_MS, WINDOW_MS)


def watermark_delay_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows per feed under each candidate watermark delay."""
    return lateness.watermark_delay_sweep(united(spark, base_dir))


def arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-lag quantiles per feed."""
    return lateness.arrival_lag_quantiles(united(spark, base_dir))


def window_close_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the watermark closes each vehicle window, and how long after its end."""
    return lateness.window_close_latency(united(spark, base_dir), MERGE_DELAY_MS, WINDOW_MS)


def out_of_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per feed delivered behind a later event of the same vehicle and feed."""
    return lateness.out_of_order_rows(united(spark, base_dir))


def running_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distance per vehicle feed from speed, one second per reading."""
    rows = united(spark, base_dir).select("seq", "vin", "source", "eventTime", "speed")
    return running.running_distance(rows).select("seq", "vin", "source", "eventTime", "distance_run")


def bounded_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed level per vehicle rebuilt from speed-change commands, clamped at every step."""
    steps = read_table(spark, base_dir, "speed_steps")
    return running.bounded_running_total(steps)


def valid_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_rows(united(spark, base_dir))


def merge_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backfill merge with all its taps, returned as the audit log it wrote."""
    root = fresh_path(spark, "audited-merge")
    audit_merge_job(spark, base_dir, f"{root}/audit", f"{root}/timeline")
    return spark.read.parquet(f"{root}/audit").select("log_seq", "log_ts", "level", "task", "message")


def audit_log_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merged row as its lines in the audit log tell it, and whether they read back as the row.

    The log console's four traces run over the log first; one that finds no
    line although rows were merged is an error.
    """
    root = fresh_path(spark, "audit-roundtrip")
    audit_merge_job(spark, base_dir, f"{root}/audit", f"{root}/timeline")
    log = spark.read.parquet(f"{root}/audit")
    timeline = backfill.read_timeline(spark, f"{root}/timeline")
    if not timeline.isEmpty():
        for trace in (logs.log_input_trace, logs.log_output_trace, logs.log_window_trace, logs.log_window_sizes):
            if trace(log, 1).isEmpty():
                raise RuntimeError(f"{trace.__name__} finds no line in the audit log")
    return audit.lines_against_rows(log, timeline)


def late_rows_by_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows per vehicle and day, to find units whose clocks or uplinks lag."""
    return lateness.late_rows_by_vehicle(united(spark, base_dir), MERGE_DELAY_MS, WINDOW_MS)


def vehicle_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of each vehicle, cut at silences of more than five minutes."""
    return trips.trips(united(spark, base_dir))


def vehicle_state_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last known reading of each feed at every moment a vehicle reported."""
    return trips.latest_readings(dict(zip(("can", "iis", "sms"), read_feeds(spark, base_dir))))


def feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of a trip in which one feed fell silent while the others went on."""
    return trips.outages(dict(zip(("CAN", "IIS", "SMS"), read_feeds(spark, base_dir))))


def feed_clock_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each vehicle's IIS and SMS clocks are from its CAN clock, day by day."""
    can, iis, sms = read_feeds(spark, base_dir)
    return clocks.feed_clock_offset(can, {"IIS": iis, "SMS": sms})


def external_stream_cutover_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed feeds against the external JSON stream, reading by reading."""
    return readings_on_both_sides(united(spark, base_dir), read_table(spark, base_dir, "feed_json"))


def arrival_lag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's arrival lags to date, day by day, from a summary stored for every day.

    A day's run reads the rows that arrived on it (the filter reaches the
    scan) and the summaries, no older rows.
    """
    path, rows = fresh_path(spark, "lag-history"), united(spark, base_dir)
    days = rows.select(F.floor(F.unix_seconds("arrival_ts") / 86_400).alias("day")).distinct().orderBy("day").collect()
    for r in days or [(0,)]:
        clocks.summarise_day(rows, dt.date(1970, 1, 1) + dt.timedelta(days=r[0]), path)
    return clocks.lag_history(spark, path)


def late_rows_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the rows a streaming merge would drop as late to a side table."""
    write_table(late_rows(spark, base_dir), out_path)
