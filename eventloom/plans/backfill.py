"""Backfill jobs for the merged timeline table.

The timeline table is Parquet, partitioned by the UTC day and hour of
``windowStart`` (``day``, ``hour``), so a replay of one day or an upsert
rewrites only the partitions it touches (dynamic partition overwrite) and
leaves the others alone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import FIRST_MS, LAST_MS, window_start
from eventloom.operators.conform import union_streams, valid_rows
from eventloom.operators.records import quarantine_reasons, telemetry_from_records
from eventloom.operators.windows import merge_ordered
from eventloom.session import ensure_checkpoint_dir
from eventloom.sources.feeds import read_feeds, read_table
from eventloom.sources.sinks import write_table

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
PARTITIONS = ["day", "hour"]


def with_day(df: DataFrame) -> DataFrame:
    """Add the partition columns: UTC day and hour of ``windowStart``, whatever the session time zone."""
    # Times beyond the calendar share its first or last day.
    ws = F.greatest(F.least("windowStart", F.lit(LAST_MS)), F.lit(FIRST_MS))
    return df.withColumns({
        "day": F.date_from_unix_date(F.floor(ws / DAY_MS).cast("int")),
        "hour": F.pmod(F.floor(ws / HOUR_MS), F.lit(24)).cast("int"),
    })


def merged_feeds(spark: SparkSession, base_dir: str, size_ms: int = 100, where=None) -> DataFrame:
    """The three feeds united and merged; ``where`` filters rows before the merge."""
    united = union_streams(*read_feeds(spark, base_dir))
    if where is not None:
        united = united.where(where)
    return merge_ordered(united, size_ms)


def write_timeline(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write merged rows as the timeline table, partitioned by day and hour.

    Only the hours present in ``df`` are replaced. Rows of an hour are brought
    together first, so an hour has a few files of a good size.
    """
    write_table(_by_hour(df), path, mode=mode, partition_by=PARTITIONS, dynamic_overwrite=True)


def _by_hour(df: DataFrame) -> DataFrame:
    return with_day(df).hint("rebalance", *PARTITIONS)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(*PARTITIONS)


def merge_job(spark: SparkSession, base_dir: str, out_path: str, size_ms: int = 100) -> None:
    """Backfill: merge the stored feeds and write the timeline table in place of any earlier one."""
    write_table(_by_hour(merged_feeds(spark, base_dir, size_ms)), out_path, mode="overwrite", partition_by=PARTITIONS)


def replay_range(spark: SparkSession, base_dir: str, out_path: str, start_ms: int, end_ms: int,
                 size_ms: int = 100) -> DataFrame:
    """Flashback replay of event times in ``[start_ms, end_ms)``.

    Bounds must be multiples of the window size so no window straddles them.
    The filter reaches the Parquet scans. Afterwards the table holds exactly the
    replayed rows within the range, also where an hour has none left, and its
    other rows as before. Returns the replayed rows.
    """
    if start_ms % size_ms or end_ms % size_ms:
        raise ValueError("range bounds must be multiples of the window size")
    cond = (F.col("eventTime") >= start_ms) & (F.col("eventTime") < end_ms)
    merged = merged_feeds(spark, base_dir, size_ms, where=cond)
    # Partition filter first, so only the folders of the replayed hours are listed and read.
    hour = F.unix_date("day") * 24 + F.col("hour")
    hours = hour.between(start_ms // HOUR_MS, (end_ms - 1) // HOUR_MS)
    try:
        table = spark.read.parquet(out_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        write_timeline(merged, out_path)  # the first run makes the table
        return spark.read.parquet(out_path).where(hours & cond).drop(*PARTITIONS)
    before = table.where(hours)
    if start_ms % HOUR_MS or end_ms % HOUR_MS:
        # The first and last hour also hold rows outside the range; they are read before their folders are replaced.
        ensure_checkpoint_dir(spark)
        merged = merged.unionByName(before.where(~cond).drop(*PARTITIONS).checkpoint())
    held = {tuple(r) for r in before.select(*PARTITIONS).distinct().collect()}
    write_timeline(merged, out_path)
    filled = {tuple(r) for r in with_day(merged.select("windowStart")).select(*PARTITIONS).distinct().collect()}
    for day, at in sorted(held - filled):
        # Overwriting by partition leaves an hour without new rows alone, so it is replaced by an empty one.
        write_table(spark.createDataFrame([], table.drop(*PARTITIONS).schema), f"{out_path}/day={day}/hour={at}", mode="overwrite")
    return spark.read.parquet(out_path).where(hours & cond).drop(*PARTITIONS)


def upsert_windows(spark: SparkSession, new_rows: DataFrame, table_path: str, size_ms: int = 100,
                   columns: list[str] | None = None) -> None:
    """Merge newly arrived rows into an existing timeline table.

    Every ``(vin, windowStart)`` group touched by a new valid row is rebuilt
    from the table's rows of that group plus the new rows (the table holds
    each millisecond's last arrival so far, so this equals a merge of all
    rows); other groups are kept. Only the hours holding touched groups are
    rewritten. Running it again with the same rows changes nothing.
    """
    ensure_checkpoint_dir(spark)
    table = spark.read.parquet(table_path)
    columns = columns or [c for c in table.columns if c not in ("windowStart", "cnt", *PARTITIONS)]
    fresh = valid_rows(new_rows).select(*columns)
    fresh = fresh.withColumn("windowStart", F.col("eventTime") - F.pmod("eventTime", F.lit(size_ms)))
    touched = fresh.select("vin", "windowStart").distinct()
    hours = with_day(touched).select(*PARTITIONS).distinct()

    # Rows of the touched hours (partitions pruned by the join), split into
    # untouched groups (kept as they are) and touched groups (merged again).
    in_hours = table.join(hours, on=PARTITIONS, how="left_semi").drop(*PARTITIONS)
    tagged = in_hours.join(touched.withColumn("_touched", F.lit(True)), on=["vin", "windowStart"], how="left")
    kept = tagged.where(F.col("_touched").isNull()).drop("_touched")
    old = tagged.where(F.col("_touched")).select(*columns)
    remerged = merge_ordered(old.unionByName(fresh.drop("windowStart")), size_ms, validate=False)
    result = kept.unionByName(remerged.select(*kept.columns))
    # The table is read and rewritten by the same job: cut the lineage first.
    write_timeline(result.checkpoint(eager=True), table_path)


def read_groups(spark: SparkSession, path: str, before: int | None = None, keys=("vin", "windowStart")) -> DataFrame:
    """A table of several runs, such as a timeline: each group as its latest run wrote it.

    ``before`` leaves out that run and later ones. Only runs after the first,
    which hold the groups rewritten since, are searched for the latest one.
    """
    rows = spark.read.parquet(path)
    rows = rows if before is None else rows.where(F.col("run") < before)
    latest = rows.where("run > 0").groupBy(*keys).agg(F.max("run").alias("latest"))
    columns = [c for c in rows.columns if c not in ("run", "batch", *PARTITIONS)]
    return rows.join(latest, list(keys), "left").where(F.col("run") == F.coalesce("latest", F.lit(0))).select(*columns)


def upsert_groups(spark: SparkSession, new_rows: DataFrame, path: str, run: int, part: str = "", size_ms: int = 100) -> None:
    """Write the groups that ``new_rows`` touch, rebuilt from their rows so far and the new ones, as run ``run``.

    Other groups are neither read again nor written. The table holds each
    millisecond's last arrival so far, so a group's result equals a merge of
    all its rows. The same run again replaces itself and changes nothing.
    ``part`` is a folder below the run, for tables that have one.
    """
    before = read_groups(spark, path, before=run)
    columns = [c for c in before.columns if c not in ("windowStart", "cnt")]
    fresh = valid_rows(new_rows).select(*columns)
    touched = fresh.select("vin", window_start("eventTime", size_ms).alias("windowStart")).distinct()
    old = before.join(touched, ["vin", "windowStart"], "left_semi").select(*columns)
    rebuilt = merge_ordered(old.unionByName(fresh), size_ms, validate=False)
    write_table(rebuilt, f"{path}/run={run}{part}", mode="overwrite")


def upsert_job(spark: SparkSession, base_dir: str, table_path: str, cutoff: str, size_ms: int = 100) -> DataFrame:
    """Two runs over the feeds split at an arrival instant, into one timeline table whose touched hours are rewritten.

    Any Parquet reader can use the table as it is; ``upsert_groups_job`` writes less.
    """
    united = union_streams(*read_feeds(spark, base_dir))
    cut = F.to_timestamp(F.lit(cutoff))
    write_timeline(merge_ordered(united.where(F.col("arrival_ts") < cut), size_ms), table_path)
    upsert_windows(spark, united.where(F.col("arrival_ts") >= cut), table_path, size_ms)
    return read_timeline(spark, table_path)


def upsert_groups_job(spark: SparkSession, base_dir: str, table_path: str, cutoff: str, size_ms: int = 100) -> DataFrame:
    """Two runs over the feeds split at an arrival instant: a backfill, then only the groups that later rows touch."""
    united = union_streams(*read_feeds(spark, base_dir))
    cut = F.to_timestamp(F.lit(cutoff))
    write_table(merge_ordered(united.where(F.col("arrival_ts") < cut), size_ms), f"{table_path}/run=0", mode="overwrite")
    upsert_groups(spark, united.where(F.col("arrival_ts") >= cut), table_path, 1, size_ms=size_ms)
    return read_groups(spark, table_path)


JSON_SEQ = ["arrival_ts", "record_id"]
JSON_COLUMNS = ["vin", "speed", "distance", "eventTime", "sourceType", "source", "attr21", "attr31", "attr32",
                "sentAt", "record_id", "arrival_ts", "windowStart", "cnt"]


def merge_records(records: DataFrame, size_ms: int = 100) -> DataFrame:
    """Telemetry from raw JSON records, merged: the latest ``(arrival_ts, record_id)`` wins."""
    rows = telemetry_from_records(records)
    return merge_ordered(rows, size_ms, seq=JSON_SEQ, validate=False).select(*JSON_COLUMNS)


def json_backfill(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str,
                  size_ms: int = 100) -> DataFrame:
    """Reprocess all stored JSON records into the timeline table; rejected records go to quarantine.

    Both tables are written anew, so a repeated run leaves nothing double.
    """
    records = read_table(spark, base_dir, "feed_json")
    write_table(quarantine_reasons(records).select("record_id", "shard", "arrival_ts", "value", "reason"),
                quarantine_path, mode="overwrite")
    write_table(_by_hour(merge_records(records, size_ms)), out_path, mode="overwrite", partition_by=PARTITIONS)
    return read_timeline(spark, out_path).select(*JSON_COLUMNS)
