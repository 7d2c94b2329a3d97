"""Streaming jobs over the feeds and the raw record stream, each a function of ``(spark, base_dir)``.

Each job reads the stored tables as file streams with declared schemas,
keeps its progress in a checkpoint below the session's work root, appends
its output to a table, processes everything available, and returns the
table read back. Window size and watermark delay are duration settings.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from eventloom.functions.time import FIRST_MS, LAST_MS, duration_ms, window_start
from eventloom.operators.audit import audit_lines, merged_row_taps, merged_size_taps, stage_audit_tap
from eventloom.operators.conform import union_streams, valid_rows
from eventloom.operators.records import parse_records, quarantine_reasons, telemetry_from_records
from eventloom.operators.trips import joined_trips, trip_parts
from eventloom.operators.windows import dedup_last_wins, merge_ordered
from eventloom.plans.backfill import DAY_MS, HOUR_MS, JSON_COLUMNS, JSON_SEQ, read_groups, upsert_groups
from eventloom.schemas import RECORD_SCHEMA, UNION_COLUMNS
from eventloom.session import fresh_path
from eventloom.sources.feeds import read_feeds, stream_feeds, table_glob
from eventloom.sources.records import read_record_stream
from eventloom.sources.sinks import write_table
from eventloom.streaming.merge import (
    buffered_windows, distinct_count_stream, drop_late, greatest_times_stream, is_closed, last_arrivals_stream, merge_stream,
    watermark, with_event_watermark,
)
from eventloom.streaming.runner import await_all, read_batches, run_available, start_available, write_batch


@dataclass(frozen=True)
class MergeSettings:
    """Settings of the streaming merge, with units as the job configuration states them."""

    window_size: str = "100 milliseconds"
    watermark_delay: str = "60100 milliseconds"
    #: Files of each feed that one micro-batch reads, so that a backlog is worked off in bounded steps.
    max_files_per_trigger: int | None = 1000
    #: ``"rocksdb"`` keeps streaming state in RocksDB (off-heap, spills to disk) instead of the
    #: executor heap; it applies to checkpoints started with it.
    state_store: str | None = None

    @property
    def size_ms(self) -> int:
        return duration_ms(self.window_size)

    @property
    def delay_ms(self) -> int:
        return duration_ms(self.watermark_delay)


DEFAULT = MergeSettings()
MERGED_COLUMNS = UNION_COLUMNS + ["windowStart", "cnt"]


def _feeds(spark: SparkSession, base_dir: str, settings: MergeSettings) -> list[DataFrame]:
    return stream_feeds(spark, base_dir, max_files_per_trigger=settings.max_files_per_trigger)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    """Where a job keeps its output and checkpoints: the caller's folder (to resume), else a new one."""
    return root.rstrip("/") if root else fresh_path(spark, name)


TRIP_PAUSE_MS = 300_000
AUDIT_COLUMNS = ["stage", "log_seq", "log_ts", "level", "task", "message", "vin", "eventTime", "windowStart"]


def _batch_log(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """All audit lines of one micro-batch: its input rows, and for each window it closed the size and the rows."""
    row, group = ["seq", "vin", "eventTime"], ["vin", "windowStart"]
    level = F.col("level")
    # Tasks start in this order: the longest first, so that none is left running alone at the end.
    stages = [
        (F.when(level == "INFO", "window").otherwise("output"), level, "Window", merged_row_taps(merged, carry=[*row, "windowStart"])),
        (F.lit("input"), "WARN", "Watermarking", stage_audit_tap(rows, carry=row)),
        (F.lit("size"), "INFO", "Window", merged_size_taps(merged, carry=group)),
    ]
    log = [audit_lines(lines, level, task, "seq", carry=[c for c in ("vin", "eventTime", "windowStart") if c in lines.columns])
           .withColumn("stage", stage) for stage, level, task, lines in stages]
    return union_streams(*log, columns=AUDIT_COLUMNS)


def _is_late(size_ms: int, closed: int | None) -> Column:
    """Whether no window will emit a valid row: its own ends at or before ``closed``, or its time is beyond the calendar."""
    lost = ~F.col("eventTime").between(FIRST_MS, LAST_MS)
    return lost if closed is None else lost | is_closed(size_ms, closed)


def _run_merge(spark: SparkSession, base_dir: str, settings: MergeSettings, per_feed_watermark: bool, root: str) -> None:
    """Run the merge over what is available, below ``root``.

    A micro-batch moves the watermark first, and then merges its rows with those
    kept of open windows: what the watermark closes is written at once, so that
    of a backlog, too, only the last windows are kept. One checkpoint covers
    everything written: ``timeline`` (the merged rows, as run 0), ``audit``,
    ``late`` (rows whose window had closed), ``progress`` (up to when windows
    are closed) and ``open`` (the last arrivals of open windows, in one of two
    folders in turn). Each batch's part is replaced if the batch runs again.
    """
    feeds = _feeds(spark, base_dir, settings)
    silent = [i for i, f in enumerate(read_feeds(spark, base_dir)) if valid_rows(f).isEmpty()] if per_feed_watermark else []
    # The greatest times come first, so that reading them reads no other rows.
    both = union_streams(greatest_times_stream(feeds), union_streams(*feeds), columns=["greatest", *UNION_COLUMNS])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("greatest is null").select(*UNION_COLUMNS)
        before = read_batches(spark, f"{root}/progress", before=batch_id).agg(F.max("closed")).first()[0] if batch_id else None
        times = batch.where("greatest is not null").select("greatest").first()
        reached = times and watermark(times.greatest, settings.delay_ms, per_feed_watermark, silent)
        closed = max((t for t in (before, reached) if t is not None), default=None)

        late = _is_late(settings.size_ms, before)
        live = valid_rows(rows).where(~late)
        if batch_id:
            live = live.unionByName(spark.read.schema(rows.schema).parquet(f"{root}/open/{(batch_id - 1) % 2}"))
        closes = F.lit(False) if closed is None else is_closed(settings.size_ms, closed)
        merged = merge_ordered(live.where(closes), settings.size_ms)
        write_batch(merged, f"{root}/timeline/run=0", batch_id)
        dedup_last_wins(live.where(~closes)).write.mode("overwrite").parquet(f"{root}/open/{batch_id % 2}")
        # The lines are taken from the rows as written, so that windows are numbered once.
        written = spark.read.schema(merged.schema).parquet(f"{root}/timeline/run=0/batch={batch_id}")
        write_batch(_batch_log(rows, written), f"{root}/audit", batch_id)
        write_batch(valid_rows(rows).where(late), f"{root}/late", batch_id)
        write_batch(spark.createDataFrame([(closed,)], "closed bigint"), f"{root}/progress", batch_id)

    run_available(both, f"{root}/checkpoint", on_batch=on_batch, output_mode="update", state_store=settings.state_store)


def _merge_job(spark: SparkSession, base_dir: str, settings: MergeSettings, per_feed_watermark: bool,
               name: str, root: str | None) -> DataFrame:
    root = _root(spark, root, name)
    _run_merge(spark, base_dir, settings, per_feed_watermark, root)
    return read_batches(spark, f"{root}/timeline/run=0").select(*MERGED_COLUMNS)


def merge_stream_audit_log(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                           root: str | None = None) -> DataFrame:
    """The streaming merge's audit log: every input row, and size, window rows and output rows of each closed window."""
    root = _root(spark, root, "merge-audit")
    _run_merge(spark, base_dir, settings, False, root)
    log = read_batches(spark, f"{root}/audit")
    return log.select(F.substring_index("message", ": ", 1).alias("marker"), F.when(F.col("stage") != "size", F.col("log_seq")).alias("seq"),
                      "vin", "eventTime", "windowStart", "message")


def repair_timeline(spark: SparkSession, root: str, settings: MergeSettings = DEFAULT) -> None:
    """Put a stopped merge's late rows into its timeline, and the rows of windows it has not closed yet.

    Only groups with such rows are rewritten, as run 1 of the timeline. Both
    kinds of rows are taken from what the merge has kept, so the feeds are not
    read again. A repeated repair replaces the first and changes nothing;
    repair again after the merge has gone on, since windows it closed meanwhile
    may have more rows.
    """
    last = spark.read.parquet(f"{root}/progress").agg(F.max("batch")).first()[0]
    late = read_batches(spark, f"{root}/late").select(*UNION_COLUMNS)
    pending = spark.read.parquet(f"{root}/open/{last % 2}").select(*UNION_COLUMNS)
    upsert_groups(spark, late.unionByName(pending), f"{root}/timeline", 1, "/batch=0", settings.size_ms)


def merge_stream_late_repair(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                             root: str | None = None) -> DataFrame:
    """The streaming merge, its late rows kept in a side table, and the timeline after they are put in."""
    root = _root(spark, root, "merge-repair")
    _run_merge(spark, base_dir, settings, False, root)
    repair_timeline(spark, root, settings)
    return read_groups(spark, f"{root}/timeline").select(*MERGED_COLUMNS)


def merge_ordered_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                         root: str | None = None) -> DataFrame:
    """The streaming merge job, watermark set once after the union; taps go to the audit log.

    ``root`` holds the timeline table, the audit log and the checkpoints;
    running again on the same ``root`` resumes where the last run stopped.
    """
    return _merge_job(spark, base_dir, settings, False, "merge-stream", root)


def merge_ordered_feed_watermark(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                                 root: str | None = None) -> DataFrame:
    """The streaming merge with a watermark on each feed, so a lagging feed keeps its rows."""
    return _merge_job(spark, base_dir, settings, True, "merge-feed-watermark", root)


def vehicle_latest_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                          root: str | None = None) -> DataFrame:
    """A live table with each vehicle's newest reading, taken whole; on a tie in time the later arrival.

    The table is the state: a micro-batch merges its newest readings into it, so
    no row comes too late and a restart goes on from what is written. It is
    written in turn to one of two folders while readers use the other; each has
    one row a vehicle.
    """
    root = _root(spark, root, "latest-readings")
    newest = F.max_by(F.struct(*UNION_COLUMNS), F.struct("eventTime", "seq"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(batch)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(f"{root}/{(batch_id - 1) % 2}"))
        _write_in_turn(rows.groupBy("vin").agg(newest.alias("row")).select("row.*"), root, batch_id)

    run_available(union_streams(*_feeds(spark, base_dir, settings)), f"{root}/checkpoint", on_batch=on_batch)
    return read_last_written(spark, root).select(*UNION_COLUMNS)


def _write_in_turn(table: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole table beside the one that readers use, and then point them to it."""
    table.write.mode("overwrite").parquet(f"{root}/{batch_id % 2}")
    write_batch(table.sparkSession.createDataFrame([(batch_id % 2,)], "folder int"), f"{root}/written", batch_id)


def read_last_written(spark: SparkSession, root: str) -> DataFrame:
    """The live table below ``root``, as its stream last wrote it."""
    return spark.read.parquet(f"{root}/{spark.read.parquet(f'{root}/written').agg(F.max_by('folder', 'batch')).first()[0]}")


def vehicle_trips_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                         root: str | None = None) -> DataFrame:
    """A live table of finished trips, each added when it ends and corrected when late readings arrive.

    A trip is finished once the watermark is past its end and the longest
    pause. Readings are kept by day; a micro-batch works out again only the
    vehicles' hours that it brings readings for, and joins the parts of trips
    in all hours, a few rows each, into trips.
    """
    root = _root(spark, root, "trips-stream")
    kept = "vin string, eventTime long, seq long, speed int, span long, batch int, day int"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(batch).select("vin", "eventTime", "seq", "speed", window_start("eventTime", HOUR_MS).alias("span"))
        rows = rows.withColumn("day", F.floor(F.greatest(F.least("span", F.lit(LAST_MS)), F.lit(FIRST_MS)) / DAY_MS).cast("int"))
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{root}/readings/batch={batch_id}")
        readings = spark.read.schema(kept).parquet(f"{root}/readings").where(F.col("batch") <= batch_id)
        hour = ["day", "vin", "span"]
        touched = readings.where(F.col("batch") == batch_id).select(*hour).distinct()
        parts = trip_parts(readings.join(touched, hour, "left_semi"), TRIP_PAUSE_MS, HOUR_MS)
        write_table(parts, f"{root}/parts/run={batch_id}", mode="overwrite")
        parts = read_groups(spark, f"{root}/parts", before=batch_id + 1, keys=("vin", "span"))
        reached = (parts.agg(F.max("end")).first()[0] or 0) - settings.delay_ms
        _write_in_turn(joined_trips(parts, TRIP_PAUSE_MS).where(F.col("tripEnd") < reached - TRIP_PAUSE_MS), root, batch_id)

    run_available(union_streams(*_feeds(spark, base_dir, settings)), f"{root}/checkpoint", on_batch=on_batch)
    return read_last_written(spark, root)


def union_streams_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                         root: str | None = None) -> DataFrame:
    """The three feed streams united by name, appended to a table."""
    root = _root(spark, root, "union-stream")
    run_available(union_streams(*_feeds(spark, base_dir, settings)), f"{root}/checkpoint", output_path=f"{root}/out")
    return spark.read.parquet(f"{root}/out").select(*UNION_COLUMNS)


def drain_sink_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                      root: str | None = None) -> DataFrame:
    """Consume the united feed stream, store none of it, and count the rows consumed.

    Each micro-batch is consumed and its row count observed as a stream
    metric; the count is also kept as one small row per batch id (replaced if
    the batch runs again), so the total over the whole stream survives
    restarts without recounting.
    """
    root = _root(spark, root, "drain-stream")
    observed = union_streams(*_feeds(spark, base_dir, settings)).observe("drained", F.count(F.lit(1)).alias("rows"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        write_batch(spark.createDataFrame([(batch_id, n)], "batch_id bigint, rows bigint"), f"{root}/counts", batch_id)

    run_available(observed, f"{root}/checkpoint", on_batch=on_batch)
    try:
        counts = spark.read.parquet(f"{root}/counts")
    except AnalysisException:  # no batch has run yet: nothing consumed
        return spark.createDataFrame([(0,)], "rows bigint")
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))


def late_data_drop(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                   root: str | None = None) -> DataFrame:
    """Pass feed rows whose window is still open under the watermark; drop the others."""
    root = _root(spark, root, "late-drop")
    kept = drop_late(union_streams(*_feeds(spark, base_dir, settings)), settings.size_ms, settings.delay_ms)
    run_available(kept.select("seq", "vin", "eventTime", "windowStart"), f"{root}/checkpoint", output_path=f"{root}/out")
    return spark.read.parquet(f"{root}/out").select("seq", "vin", "eventTime", "windowStart")


def _watermarked_union(spark: SparkSession, base_dir: str, settings: MergeSettings) -> DataFrame:
    united = valid_rows(union_streams(*_feeds(spark, base_dir, settings)))
    return with_event_watermark(united, settings.delay_ms)


def window_sort_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                       root: str | None = None) -> DataFrame:
    """Each closed vehicle window's survivors in time order, appended once per window."""
    root = _root(spark, root, "sort-stream")
    rows = _watermarked_union(spark, base_dir, settings).select("vin", "eventTime", "seq", "_event_ts")
    windows = buffered_windows(rows, settings.size_ms, payload=[])
    out = windows.select("vin", "windowStart", F.transform("_kept", lambda x: x["eventTime"]).alias("event_times"),
                         F.transform("_kept", lambda x: x["seq"]).alias("seqs"))
    run_available(out, f"{root}/checkpoint", output_path=f"{root}/out", state_store=settings.state_store)
    return spark.read.parquet(f"{root}/out")


def window_distinct_count_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                                 root: str | None = None) -> DataFrame:
    """Distinct event times per closed vehicle window, appended once per window."""
    root = _root(spark, root, "count-stream")
    counts = distinct_count_stream(_watermarked_union(spark, base_dir, settings), settings.size_ms)
    run_available(counts, f"{root}/checkpoint", output_path=f"{root}/out", state_store=settings.state_store)
    return spark.read.parquet(f"{root}/out")


def dedup_last_wins_stream(spark: SparkSession, base_dir: str, settings: MergeSettings = DEFAULT,
                           root: str | None = None) -> DataFrame:
    """Last arrival per vehicle and millisecond, emitted once its window closes."""
    root = _root(spark, root, "dedup-stream")
    last = last_arrivals_stream(_watermarked_union(spark, base_dir, settings), settings.size_ms, columns=UNION_COLUMNS)
    run_available(last.select(*UNION_COLUMNS), f"{root}/checkpoint", output_path=f"{root}/out",
                  state_store=settings.state_store)
    return spark.read.parquet(f"{root}/out").select(*UNION_COLUMNS)


# --- the raw JSON record stream -------------------------------------------------


def record_stream(spark: SparkSession, base_dir: str, start_at: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records as a stream in file order, from a configurable start position.

    ``start_at`` (an instant) starts the stream at records that reached it
    from then on; by default it starts at the earliest record.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    stream = read_record_stream(spark, "parquet", options, table_glob(base_dir, "feed_json"), RECORD_SCHEMA)
    if start_at is not None:
        stream = stream.where(F.col("arrival_ts") >= F.to_timestamp(F.lit(start_at)))
    return stream


INGEST_COLUMNS = ["record_id", "shard", "arrival_ts", "vin", "speed", "distance", "eventTime", "sourceType", "source",
                  "attr21", "attr31", "attr32", "sentAt", "lat", "lon", "fw", "corrupt_record"]


def json_stream_ingest(spark: SparkSession, base_dir: str, start_at: str | None = None,
                       root: str | None = None, settings: MergeSettings = DEFAULT) -> DataFrame:
    """Raw records parsed into typed telemetry rows; undecodable text kept in ``corrupt_record``."""
    root = _root(spark, root, "json-ingest")
    typed = parse_records(record_stream(spark, base_dir, start_at, settings.max_files_per_trigger))
    run_available(typed.select(*INGEST_COLUMNS), f"{root}/checkpoint", output_path=f"{root}/out")
    return spark.read.parquet(f"{root}/out").select(*INGEST_COLUMNS)


@dataclass(frozen=True)
class RecordSource:
    """Where raw records come from: any source that holds them at rest and as a stream."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None
    #: The cut-over: records that arrived before it are history, the stream starts with those from it on.
    start_at: str = "2024-05-08T00:00:00Z"

    def stored(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.format(self.format).options(**self.options).schema(RECORD_SCHEMA).load(self.path)
        return rows.where(F.col("arrival_ts") < F.to_timestamp(F.lit(self.start_at)))

    def live(self, spark: SparkSession) -> DataFrame:
        rows = read_record_stream(spark, self.format, dict(self.options), self.path, RECORD_SCHEMA)
        return rows.where(F.col("arrival_ts") >= F.to_timestamp(F.lit(self.start_at)))


def load_history(spark: SparkSession, source: RecordSource, table: str) -> None:
    """Write the typed records from before the cut-over; a repeated load replaces them."""
    write_batch(parse_records(source.stored(spark)).select(*INGEST_COLUMNS), f"{table}/loaded_by=backfill", 0)


def follow_records(spark: SparkSession, source: RecordSource, table: str, checkpoint: str) -> None:
    """Append the typed records from the cut-over on, each once; a restart goes on from the checkpoint."""
    run_available(parse_records(source.live(spark)).select(*INGEST_COLUMNS), checkpoint,
                  on_batch=lambda batch, batch_id: write_batch(batch, f"{table}/loaded_by=stream", batch_id))


def json_backfill_then_stream(spark: SparkSession, base_dir: str, source: RecordSource | None = None,
                              root: str | None = None) -> DataFrame:
    """History up to the cut-over, then the stream from it on, in one table; ``loaded_by`` tells which run a row is from."""
    root = _root(spark, root, "json-handover")
    source = source or RecordSource(options={"maxFilesPerTrigger": str(DEFAULT.max_files_per_trigger)}, path=table_glob(base_dir, "feed_json"))
    load_history(spark, source, f"{root}/records")
    follow_records(spark, source, f"{root}/records", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/records").select(*INGEST_COLUMNS, "loaded_by")


def merge_ordered_json_stream(spark: SparkSession, base_dir: str, start_at: str | None = None,
                              settings: MergeSettings = DEFAULT, root: str | None = None) -> DataFrame:
    """Raw records validated and merged into ordered, numbered vehicle windows; rejects quarantined."""
    root = _root(spark, root, "json-merge-stream")
    rejected = quarantine_reasons(record_stream(spark, base_dir, start_at, settings.max_files_per_trigger))
    quarantine = start_available(rejected.select("record_id", "shard", "arrival_ts", "value", "reason"),
                                 f"{root}/checkpoint-quarantine", output_path=f"{root}/quarantine")
    rows = telemetry_from_records(record_stream(spark, base_dir, start_at, settings.max_files_per_trigger))
    cols = [c for c in JSON_COLUMNS if c not in ("windowStart", "cnt")]
    merged = merge_stream(with_event_watermark(rows.select(*cols), settings.delay_ms), settings.size_ms,
                          seq=JSON_SEQ, columns=cols)
    await_all(quarantine, start_available(merged.select(*JSON_COLUMNS), f"{root}/checkpoint",
                                          output_path=f"{root}/out", state_store=settings.state_store))
    return spark.read.parquet(f"{root}/out").select(*JSON_COLUMNS)
